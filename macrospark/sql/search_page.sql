WITH m AS (SELECT id, row_number() OVER (ORDER BY id) AS position FROM stored_recipe_docs
  WHERE diet_type = 'vegan' AND contains(recipe_name_lower, 'tofu')),
t AS (SELECT count(*) AS total_count FROM m)
SELECT CAST(m.position AS BIGINT) AS position, m.id, CAST(2 AS BIGINT) AS page, CAST(15 AS BIGINT) AS page_size,
  t.total_count, CAST(greatest(ceil(t.total_count / 15), 1) AS BIGINT) AS total_pages
FROM t LEFT JOIN m ON m.position BETWEEN 16 AND 30
