SELECT id, diet_type, avg_protein_g, avg_carbs_g, avg_fat_g, recipe_count, is_highest_protein, generated_at, source FROM stored_diet_docs
