-- Each details_v2 row's latest cells as (qualifier, value) pairs in qualifier byte order.
WITH latest AS (
  SELECT row_key, qualifier, max(ts) AS ts, arg_max(value, (ts, value)) AS value
  FROM entity_cells WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807
  GROUP BY row_key, qualifier)
SELECT row_key, list({'qualifier': qualifier, 'value': value} ORDER BY qualifier) AS cells, count(*) AS n_cells
FROM latest GROUP BY row_key
