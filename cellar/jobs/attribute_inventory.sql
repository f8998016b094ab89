-- Per details_v2 attribute: rows using it, most values in one row, all values.
-- Text of bytes: valid UTF-8 decodes directly; otherwise the hex digits are cut into
-- well-formed sequences, truncated sequence prefixes and single bytes, and each piece
-- that is not a whole sequence becomes one U+FFFD.
WITH latest AS (
  SELECT row_key, qualifier, max(ts) AS ts, arg_max(value, (ts, value)) AS value
  FROM entity_cells WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807
  GROUP BY row_key, qualifier),
decoded AS (
  SELECT row_key, qualifier, split_part(coalesce(try(decode(qualifier)), array_to_string(list_transform(regexp_extract_all(hex(qualifier),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')), ':', 1) AS attribute,
  coalesce(try(decode(value)), array_to_string(list_transform(regexp_extract_all(hex(value),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')) AS v
  FROM latest)
, per_row AS (SELECT row_key, attribute, count(*) AS n FROM decoded GROUP BY row_key, attribute)
SELECT attribute, count(*) AS row_count, max(n) AS max_values, sum(n)::BIGINT AS total_values FROM per_row GROUP BY attribute
