SELECT id, diet_type, recipe_name, recipe_name_lower FROM stored_recipe_docs WHERE contains(recipe_name_lower, 'tofu')
