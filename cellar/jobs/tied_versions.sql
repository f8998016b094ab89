-- Cells whose greatest visible ts carries two or more distinct values.
WITH t AS (
  SELECT 'entity' AS table_name, * FROM entity_cells
  UNION ALL SELECT 'activity', * FROM activity_cells
  UNION ALL SELECT 'docs', * FROM document_cells),
v AS (SELECT * FROM t WHERE ts >= 0 AND ts < 9223372036854775807),
top AS (SELECT table_name, row_key, family, qualifier, max(ts) AS ts FROM v GROUP BY ALL)
SELECT v.table_name, v.row_key, v.family, v.qualifier, v.ts,
       count(DISTINCT v.value) AS n_values, list(DISTINCT v.value ORDER BY v.value) AS "values"
FROM v JOIN top USING (table_name, row_key, family, qualifier, ts)
GROUP BY ALL HAVING count(DISTINCT v.value) >= 2
