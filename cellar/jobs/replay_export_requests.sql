-- Final export folders after applying every valid export request in submission order, with the
-- last writer's record count (rows of its family and range that have an id attribute).
-- Text of bytes: valid UTF-8 decodes directly; otherwise the hex digits are cut into
-- well-formed sequences, truncated sequence prefixes and single bytes, and each piece
-- that is not a whole sequence becomes one U+FFFD.
WITH req AS (SELECT DISTINCT request_id, submitted_at, argv FROM task_requests),
all_cells AS (
  SELECT 'entity' AS table_name, * FROM entity_cells
  UNION ALL SELECT 'activity', * FROM activity_cells
  UNION ALL SELECT 'docs', * FROM document_cells),
exports AS (
  SELECT request_id, submitted_at, argv[2] AS table_name, argv[3] AS family, argv[4] AS start_row, argv[5] AS stop_row,
         argv[6] AS format, CASE WHEN argv[4] = '' THEN 'ALL' ELSE replace(argv[4], ':', '_') END AS folder
  FROM req WHERE len(argv) >= 6 AND argv[1] = 'export' AND argv[1] IS NOT NULL AND argv[2] IS NOT NULL AND argv[3] IS NOT NULL AND argv[4] IS NOT NULL AND argv[5] IS NOT NULL AND argv[6] IS NOT NULL
    AND argv[2] IN ('entity', 'activity', 'docs') AND argv[6] IN ('csv', 'json')
    AND NOT (contains(argv[2], '/') OR argv[2] IN ('.', '..')) AND NOT (contains(argv[4], '/') OR argv[4] IN ('.', '..'))),
last AS (
  SELECT table_name, folder, arg_max(request_id, (submitted_at, request_id)) AS request_id FROM exports GROUP BY table_name, folder),
plan AS (SELECT e.* FROM exports e JOIN last USING (table_name, folder, request_id)),
latest AS (
  SELECT p.request_id, c.row_key, c.qualifier
  FROM plan p JOIN all_cells c ON c.table_name = p.table_name AND c.family = p.family
   AND CASE WHEN p.start_row <> '' AND p.start_row = p.stop_row THEN c.row_key = encode(p.start_row)
            ELSE (p.start_row = '' OR c.row_key >= encode(p.start_row)) AND (p.stop_row = '' OR c.row_key < encode(p.stop_row)) END
  WHERE c.ts >= 0 AND c.ts < 9223372036854775807
  GROUP BY p.request_id, c.row_key, c.qualifier),
exported AS (
  SELECT request_id, row_key FROM latest GROUP BY request_id, row_key
  HAVING bool_or(split_part(coalesce(try(decode(qualifier)), array_to_string(list_transform(regexp_extract_all(hex(qualifier),
    '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|[0-9A-F]{2})'),
    lambda t: CASE WHEN regexp_full_match(t, '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])') THEN decode(unhex(t)) ELSE '�' END), '')), ':', 1) = 'id')),
counts AS (SELECT request_id, count(*) AS n FROM exported GROUP BY request_id)
SELECT p.table_name, p.folder, p.request_id, p.format, coalesce(c.n, 0)::BIGINT AS record_count
FROM plan p LEFT JOIN counts c USING (request_id)
