-- Every (family, qualifier) with visible cells.
SELECT family, qualifier, count(DISTINCT row_key) AS row_count, count(*) AS cell_count,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM entity_cells WHERE ts >= 0 AND ts < 9223372036854775807
GROUP BY family, qualifier
