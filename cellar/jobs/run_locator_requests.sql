-- Locate findings of every valid locator request (prefix ignored, only name and the search column seen).
-- Text of bytes: valid UTF-8 decodes directly; otherwise the hex digits are cut into
-- well-formed sequences, truncated sequence prefixes and single bytes, and each piece
-- that is not a whole sequence becomes one U+FFFD.
WITH req AS (SELECT DISTINCT request_id, argv FROM task_requests),
all_cells AS (
  SELECT 'entity' AS table_name, * FROM entity_cells
  UNION ALL SELECT 'activity', * FROM activity_cells
  UNION ALL SELECT 'docs', * FROM document_cells),
locators AS (
  SELECT * FROM req WHERE len(argv) >= 6 AND argv[1] = 'locator' AND argv[1] IS NOT NULL AND argv[2] IS NOT NULL AND argv[3] IS NOT NULL AND argv[4] IS NOT NULL AND argv[5] IS NOT NULL AND argv[6] IS NOT NULL
    AND argv[2] IN ('entity', 'activity', 'docs')),
latest AS (
  SELECT table_name, family, row_key, qualifier, arg_max(value, (ts, value)) AS value
  FROM all_cells WHERE ts >= 0 AND ts < 9223372036854775807
  GROUP BY table_name, family, row_key, qualifier),
per_request AS (
  SELECT l.request_id, c.row_key, l.argv[6] = 'name' AS wants_name,
         max(c.value) FILTER (WHERE c.qualifier = 'name'::BLOB) AS name_value,
         bool_or(c.qualifier = encode(l.argv[5])) AS has_search
  FROM locators l JOIN latest c ON c.table_name = l.argv[2] AND c.family = l.argv[3]
   AND c.qualifier IN ('name'::BLOB, encode(l.argv[5]))
  GROUP BY l.request_id, c.row_key, l.argv[6])
SELECT request_id, coalesce(try(decode(row_key)), array_to_string(list_transform(regexp_extract_all(hex(row_key),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')) AS row_key,
  CASE WHEN wants_name THEN coalesce(try(decode(name_value)), array_to_string(list_transform(regexp_extract_all(hex(name_value),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')) END AS constant_value
FROM per_request WHERE name_value IS NOT NULL AND NOT has_search
