SELECT diet_type, avg_carbs_g FROM stored_diet_docs WHERE avg_carbs_g IS NOT NULL AND NOT isnan(avg_carbs_g) ORDER BY avg_carbs_g, diet_type LIMIT 1
