-- The whole details_v2 export with each record's range among the sixteen cut by the exact
-- equal-count split keys (range k holds keys from split k-1 up to split k).
-- Text of bytes: valid UTF-8 decodes directly; otherwise the hex digits are cut into
-- well-formed sequences, truncated sequence prefixes and single bytes, and each piece
-- that is not a whole sequence becomes one U+FFFD.
WITH r AS (SELECT DISTINCT row_key FROM entity_cells),
ranked AS (SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS rank, count(*) OVER () AS n FROM r),
wanted AS (SELECT DISTINCT (k * n) // 16 AS rank FROM (SELECT DISTINCT n FROM ranked), range(1, 16) AS t(k)),
splits AS (SELECT row_key AS split_key FROM ranked JOIN wanted USING (rank)),
exported AS (
WITH latest AS (
  SELECT row_key, qualifier, max(ts) AS ts, arg_max(value, (ts, value)) AS value
  FROM entity_cells WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807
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
FROM attrs GROUP BY row_key HAVING bool_or(a = 'id'))
SELECT e.row_key, e.record,
       CAST(1 + (SELECT count(*) FROM splits s WHERE e.row_key >= s.split_key) AS INTEGER) AS range_index
FROM exported e
