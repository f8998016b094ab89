-- Cells no default scan sees.
WITH t AS (
  SELECT 'entity' AS table_name, * FROM entity_cells
  UNION ALL SELECT 'activity', * FROM activity_cells
  UNION ALL SELECT 'docs', * FROM document_cells)
SELECT table_name, row_key, family, qualifier, ts, value FROM t
WHERE ts < 0 OR ts = 9223372036854775807
