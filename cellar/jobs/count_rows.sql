-- Rows of details_v2 in [demo:8:, demo:9:) with a visible cell.
SELECT count(DISTINCT row_key) AS row_count
FROM entity_cells
WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807
  AND row_key >= 'demo:8:'::BLOB AND row_key < 'demo:9:'::BLOB
