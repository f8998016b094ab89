-- Profiles in [demo:8:, demo:9:) turned into cells and exported as csv records.
-- Text of bytes: valid UTF-8 decodes directly; otherwise the hex digits are cut into
-- well-formed sequences, truncated sequence prefixes and single bytes, and each piece
-- that is not a whole sequence becomes one U+FFFD.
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
  FROM profile_cells WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807 AND row_key >= 'demo:8:'::BLOB AND row_key < 'demo:9:'::BLOB
  GROUP BY row_key, qualifier),
decoded AS (
  SELECT row_key, qualifier, split_part(coalesce(try(decode(qualifier)), array_to_string(list_transform(regexp_extract_all(hex(qualifier),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')), ':', 1) AS a,
  coalesce(try(decode(value)), array_to_string(list_transform(regexp_extract_all(hex(value),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')) AS v
  FROM latest),
attrs AS (
  SELECT row_key, a, string_agg(replace(v, '"', '\"'), '#' ORDER BY qualifier) AS vals FROM decoded GROUP BY row_key, a)
SELECT row_key, string_agg(replace(a, '"', '\"') || '#' || vals, ',' ORDER BY a <> 'id', a) AS record
FROM attrs GROUP BY row_key HAVING bool_or(a = 'id')
