-- Rows and visible cells per family.
SELECT family, count(DISTINCT row_key) AS row_count, count(*) AS cell_count
FROM entity_cells WHERE ts >= 0 AND ts < 9223372036854775807 GROUP BY family
