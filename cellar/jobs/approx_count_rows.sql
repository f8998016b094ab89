-- The exact count the estimate approximates.
SELECT CAST(count(DISTINCT row_key) AS DOUBLE) AS estimated_rows
FROM entity_cells
WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807
  AND row_key >= 'demo:8:'::BLOB AND row_key < 'demo:9:'::BLOB
