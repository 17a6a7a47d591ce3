SELECT line_no, CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT) AS row_idx FROM recipe_rows
