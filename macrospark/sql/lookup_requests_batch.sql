WITH r AS (SELECT DISTINCT request_id, recipe_id FROM api_requests WHERE route = 'recipes/{id}')
SELECT r.request_id, d.id IS NOT NULL AS found, d.id, d.diet_type, d.recipe_name, d.cuisine_type, d.protein_g, d.carbs_g, d.fat_g
FROM r LEFT JOIN stored_recipe_docs d ON d.id = r.recipe_id
