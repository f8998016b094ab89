-- Coordinates holding bytes that are not well-formed UTF-8.
WITH t AS (
  SELECT 'entity' AS table_name, * FROM entity_cells
  UNION ALL SELECT 'activity', * FROM activity_cells
  UNION ALL SELECT 'docs', * FROM document_cells),
f AS (SELECT table_name, row_key, family, qualifier, ts,
             try(decode(row_key)) IS NULL AS bk, try(decode(qualifier)) IS NULL AS bq,
             try(decode(value)) IS NULL AS bv FROM t)
SELECT table_name, row_key, family, qualifier, ts,
       bool_or(bk) AS bad_key, bool_or(bq) AS bad_qualifier, bool_or(bv) AS bad_value
FROM f WHERE bk OR bq OR bv GROUP BY ALL
