-- Profiles under the prefix demo:1 whose latest cells hold no email, with their name.
WITH p AS (
  SELECT encode('demo:' || nation_code || ':' || profile_id) AS row_key,
         CAST(floor(epoch_us(updated_at) / 1000) AS BIGINT) AS ts, * FROM profiles),
c AS (
  SELECT row_key, 'id' AS q, ts, CAST(profile_id AS VARCHAR) AS v FROM p
  UNION ALL SELECT row_key, 'name', ts, full_name FROM p
  UNION ALL SELECT row_key, 'email', ts, email FROM p
  UNION ALL SELECT row_key, 'email:work', ts, work_email FROM p
  UNION ALL SELECT row_key, 'segment', ts, segment FROM p
  UNION ALL SELECT row_key, 'phone', ts, phone FROM p
  UNION ALL SELECT row_key, 'note', ts, note FROM p),
profile_cells AS (
  SELECT row_key, 'details_v2' AS family, encode(q) AS qualifier, ts, encode(v) AS value
  FROM c WHERE v IS NOT NULL),
latest AS (
  SELECT row_key, qualifier, max(ts) AS ts, arg_max(value, (ts, value)) AS value
  FROM profile_cells WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807 AND row_key >= 'demo:1'::BLOB AND row_key < 'demo:2'::BLOB
  GROUP BY row_key, qualifier),
per_row AS (
  SELECT row_key, max(value) FILTER (WHERE qualifier = 'name'::BLOB) AS name_value,
         bool_or(qualifier = 'email'::BLOB) AS has_search
  FROM latest GROUP BY row_key)
SELECT decode(row_key) AS row_key, decode(name_value) AS constant_value FROM per_row WHERE NOT has_search
