SELECT * FROM stored_recipe_docs WHERE id = 'dash-100'
