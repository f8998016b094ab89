-- Latest visible version of every entity cell.
SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, (ts, value)) AS value
FROM entity_cells WHERE ts >= 0 AND ts < 9223372036854775807
GROUP BY row_key, family, qualifier
