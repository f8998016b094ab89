-- Cell rows stored more than once.
WITH t AS (
  SELECT 'entity' AS table_name, * FROM entity_cells
  UNION ALL SELECT 'activity', * FROM activity_cells
  UNION ALL SELECT 'docs', * FROM document_cells)
SELECT table_name, row_key, family, qualifier, ts, value, count(*) AS copies
FROM t GROUP BY ALL HAVING count(*) >= 2
