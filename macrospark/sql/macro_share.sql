SELECT diet_type, CASE WHEN avg_protein_g IS NOT NULL AND NOT isnan(avg_protein_g) AND (coalesce(CASE WHEN isnan(avg_protein_g) THEN NULL ELSE avg_protein_g END, 0) + coalesce(CASE WHEN isnan(avg_carbs_g) THEN NULL ELSE avg_carbs_g END, 0) + coalesce(CASE WHEN isnan(avg_fat_g) THEN NULL ELSE avg_fat_g END, 0)) <> 0 THEN round_even((100 * avg_protein_g / (coalesce(CASE WHEN isnan(avg_protein_g) THEN NULL ELSE avg_protein_g END, 0) + coalesce(CASE WHEN isnan(avg_carbs_g) THEN NULL ELSE avg_carbs_g END, 0) + coalesce(CASE WHEN isnan(avg_fat_g) THEN NULL ELSE avg_fat_g END, 0))) * 100.0, 0) / 100.0 END AS protein_pct, CASE WHEN avg_carbs_g IS NOT NULL AND NOT isnan(avg_carbs_g) AND (coalesce(CASE WHEN isnan(avg_protein_g) THEN NULL ELSE avg_protein_g END, 0) + coalesce(CASE WHEN isnan(avg_carbs_g) THEN NULL ELSE avg_carbs_g END, 0) + coalesce(CASE WHEN isnan(avg_fat_g) THEN NULL ELSE avg_fat_g END, 0)) <> 0 THEN round_even((100 * avg_carbs_g / (coalesce(CASE WHEN isnan(avg_protein_g) THEN NULL ELSE avg_protein_g END, 0) + coalesce(CASE WHEN isnan(avg_carbs_g) THEN NULL ELSE avg_carbs_g END, 0) + coalesce(CASE WHEN isnan(avg_fat_g) THEN NULL ELSE avg_fat_g END, 0))) * 100.0, 0) / 100.0 END AS carbs_pct, CASE WHEN avg_fat_g IS NOT NULL AND NOT isnan(avg_fat_g) AND (coalesce(CASE WHEN isnan(avg_protein_g) THEN NULL ELSE avg_protein_g END, 0) + coalesce(CASE WHEN isnan(avg_carbs_g) THEN NULL ELSE avg_carbs_g END, 0) + coalesce(CASE WHEN isnan(avg_fat_g) THEN NULL ELSE avg_fat_g END, 0)) <> 0 THEN round_even((100 * avg_fat_g / (coalesce(CASE WHEN isnan(avg_protein_g) THEN NULL ELSE avg_protein_g END, 0) + coalesce(CASE WHEN isnan(avg_carbs_g) THEN NULL ELSE avg_carbs_g END, 0) + coalesce(CASE WHEN isnan(avg_fat_g) THEN NULL ELSE avg_fat_g END, 0))) * 100.0, 0) / 100.0 END AS fat_pct FROM stored_diet_docs
