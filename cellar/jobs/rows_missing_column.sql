-- details_v2 rows without an exact id cell.
SELECT row_key, count(DISTINCT qualifier) AS n_cells
FROM entity_cells WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807
GROUP BY row_key HAVING NOT bool_or(qualifier = 'id'::BLOB)
