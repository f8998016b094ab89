-- Version depth of every cell.
SELECT row_key, family, qualifier, count(DISTINCT ts) AS versions, max(ts) AS latest_ts, min(ts) AS first_ts
FROM entity_cells WHERE ts >= 0 AND ts < 9223372036854775807
GROUP BY row_key, family, qualifier
