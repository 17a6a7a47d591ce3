WITH r AS (
  SELECT DISTINCT request_id, diet_type, q, page, page_size FROM api_requests WHERE route = 'recipes'),
n AS (
  SELECT request_id, (page IS NULL OR regexp_full_match(trim(page, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[+-]?[0-9]+(_[0-9]+)*')) AND (page_size IS NULL OR regexp_full_match(trim(page_size, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[+-]?[0-9]+(_[0-9]+)*')) AS valid,
         coalesce(lower(trim(diet_type, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))), '') AS diet, coalesce(lower(trim(q, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))), '') AS term,
         greatest(CASE WHEN page IS NULL THEN 1 WHEN regexp_full_match(trim(page, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[+-]?[0-9]+(_[0-9]+)*') THEN CAST(least(TRY_CAST(replace(trim(page, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '_', '') AS HUGEINT), 1000000000000000) AS BIGINT) END, 1) AS page,
         least(greatest(CASE WHEN page_size IS NULL THEN 20 WHEN regexp_full_match(trim(page_size, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[+-]?[0-9]+(_[0-9]+)*') THEN CAST(least(TRY_CAST(replace(trim(page_size, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '_', '') AS HUGEINT), 1000000000000000) AS BIGINT) END, 1), 100) AS page_size
  FROM r),
v AS (SELECT * FROM n WHERE valid),
qs AS (SELECT DISTINCT diet, term FROM v),
m AS (SELECT qs.diet, qs.term, d.id, row_number() OVER (PARTITION BY qs.diet, qs.term ORDER BY d.id) AS position
      FROM qs JOIN stored_recipe_docs d ON (qs.diet = '' OR d.diet_type = qs.diet) AND (qs.term = '' OR contains(d.recipe_name_lower, qs.term))),
tot AS (SELECT diet, term, count(*) AS total_count FROM m GROUP BY diet, term),
vt AS (SELECT v.*, coalesce(tot.total_count, 0) AS total_count FROM v LEFT JOIN tot USING (diet, term)),
hits AS (SELECT vt.request_id, m.position, m.id FROM vt JOIN m USING (diet, term)
         WHERE m.position BETWEEN (vt.page - 1) * vt.page_size + 1 AND vt.page * vt.page_size)
SELECT vt.request_id, true AS valid, vt.page, vt.page_size, CAST(vt.total_count AS BIGINT) AS total_count,
       CAST(greatest(ceil(vt.total_count / vt.page_size), 1) AS BIGINT) AS total_pages,
       CAST(h.position AS BIGINT) AS position, h.id
FROM vt LEFT JOIN hits h USING (request_id)
UNION ALL
SELECT request_id, false, NULL, NULL, NULL, NULL, NULL, NULL FROM n WHERE NOT valid
