-- The entity table as it stood on 2025-04-01 UTC.
SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, (ts, value)) AS value
FROM entity_cells WHERE ts >= 0 AND ts < 1743465600000
GROUP BY row_key, family, qualifier
