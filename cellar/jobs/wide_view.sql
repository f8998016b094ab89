-- The current details_v2 row as columns id, name, email, segment, phone and a count of the rest.
-- Text of bytes: valid UTF-8 decodes directly; otherwise the hex digits are cut into
-- well-formed sequences, truncated sequence prefixes and single bytes, and each piece
-- that is not a whole sequence becomes one U+FFFD.
WITH latest AS (
  SELECT row_key, qualifier, max(ts) AS ts, arg_max(value, (ts, value)) AS value
  FROM entity_cells WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807
  GROUP BY row_key, qualifier),
per_row AS (
  SELECT row_key,
    max(value) FILTER (WHERE qualifier = 'id'::BLOB) AS id_b,
    max(value) FILTER (WHERE qualifier = 'name'::BLOB) AS name_b,
    max(value) FILTER (WHERE qualifier = 'email'::BLOB) AS email_b,
    max(value) FILTER (WHERE qualifier = 'segment'::BLOB) AS segment_b,
    max(value) FILTER (WHERE qualifier = 'phone'::BLOB) AS phone_b,
    count(*) FILTER (WHERE qualifier NOT IN ('id'::BLOB, 'name'::BLOB, 'email'::BLOB, 'segment'::BLOB, 'phone'::BLOB)) AS n_other
  FROM latest GROUP BY row_key)
SELECT row_key,
  coalesce(try(decode(id_b)), array_to_string(list_transform(regexp_extract_all(hex(id_b),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')) AS id,
  coalesce(try(decode(name_b)), array_to_string(list_transform(regexp_extract_all(hex(name_b),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')) AS name,
  coalesce(try(decode(email_b)), array_to_string(list_transform(regexp_extract_all(hex(email_b),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')) AS email,
  coalesce(try(decode(segment_b)), array_to_string(list_transform(regexp_extract_all(hex(segment_b),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')) AS segment,
  coalesce(try(decode(phone_b)), array_to_string(list_transform(regexp_extract_all(hex(phone_b),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')) AS phone,
  n_other
FROM per_row
