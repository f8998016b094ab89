-- The twenty widest details_v2 rows by distinct qualifiers.
WITH w AS (
  SELECT row_key, count(DISTINCT qualifier) AS n_qualifiers, count(*) AS n_cells,
         sum(octet_length(value)) AS value_bytes
  FROM entity_cells WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807 GROUP BY row_key)
SELECT CAST(row_number() OVER (ORDER BY n_qualifiers DESC, row_key) AS INTEGER) AS rank,
       row_key, n_qualifiers, n_cells, CAST(value_bytes AS BIGINT) AS value_bytes
FROM w ORDER BY n_qualifiers DESC, row_key LIMIT 20
