SELECT id, diet_type, recipe_name, cuisine_type, protein_g, carbs_g, fat_g FROM stored_recipe_docs WHERE diet_type = 'vegan'
