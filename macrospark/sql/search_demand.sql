WITH white AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars),
r AS (
  SELECT DISTINCT request_id, requested_at, coalesce(lower(trim(diet_type, chars)), '') AS diet,
         coalesce(lower(trim(q, chars)), '') AS term
  FROM api_requests, white WHERE route = 'recipes'),
p AS (SELECT diet, term, count(*) AS request_count, max(requested_at) AS last_requested_at FROM r GROUP BY ALL)
SELECT diet, term, request_count, last_requested_at,
       (SELECT count(*) FROM stored_recipe_docs d
        WHERE (p.diet = '' OR d.diet_type = p.diet) AND contains(d.recipe_name_lower, p.term)) AS match_count
FROM p
