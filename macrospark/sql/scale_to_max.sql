SELECT diet_type, CASE WHEN max(avg_protein_g) OVER () IS NULL OR max(avg_protein_g) OVER () = 0 THEN NULL ELSE CAST(floor(avg_protein_g / max(avg_protein_g) OVER () * 70 + 0.5) AS BIGINT) END AS protein_width, CASE WHEN max(avg_carbs_g) OVER () IS NULL OR max(avg_carbs_g) OVER () = 0 THEN NULL ELSE CAST(floor(avg_carbs_g / max(avg_carbs_g) OVER () * 70 + 0.5) AS BIGINT) END AS carbs_width, CASE WHEN max(avg_fat_g) OVER () IS NULL OR max(avg_fat_g) OVER () = 0 THEN NULL ELSE CAST(floor(avg_fat_g / max(avg_fat_g) OVER () * 70 + 0.5) AS BIGINT) END AS fat_width, recipe_count, is_highest_protein FROM stored_diet_docs
