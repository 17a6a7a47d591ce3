SELECT CAST(sum(recipe_count) AS BIGINT) AS total_recipes,
  (SELECT diet_type FROM stored_diet_docs WHERE avg_protein_g IS NOT NULL AND NOT isnan(avg_protein_g) ORDER BY avg_protein_g DESC, diet_type LIMIT 1) AS highest_protein_diet,
  (SELECT diet_type FROM stored_diet_docs WHERE avg_carbs_g IS NOT NULL AND NOT isnan(avg_carbs_g) ORDER BY avg_carbs_g, diet_type LIMIT 1) AS lowest_carbs_diet,
  count(*) AS diet_count FROM stored_diet_docs
