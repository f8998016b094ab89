-- Row count of every valid counter request: distinct visible row keys of its family in its range.
WITH req AS (SELECT DISTINCT request_id, argv FROM task_requests),
all_cells AS (
  SELECT 'entity' AS table_name, * FROM entity_cells
  UNION ALL SELECT 'activity', * FROM activity_cells
  UNION ALL SELECT 'docs', * FROM document_cells),
counters AS (
  SELECT * FROM req WHERE len(argv) >= 5 AND argv[1] = 'counter' AND argv[1] IS NOT NULL AND argv[2] IS NOT NULL AND argv[3] IS NOT NULL AND argv[4] IS NOT NULL AND argv[5] IS NOT NULL
    AND argv[2] IN ('entity', 'activity', 'docs')),
visible AS (SELECT DISTINCT table_name, family, row_key FROM all_cells WHERE ts >= 0 AND ts < 9223372036854775807),
hits AS (
  SELECT c.request_id, count(*) AS n FROM counters c JOIN visible v
    ON v.table_name = c.argv[2] AND v.family = c.argv[3]
   AND CASE WHEN c.argv[4] <> '' AND c.argv[4] = c.argv[5] THEN v.row_key = encode(c.argv[4])
            ELSE (c.argv[4] = '' OR v.row_key >= encode(c.argv[4])) AND (c.argv[5] = '' OR v.row_key < encode(c.argv[5])) END
  GROUP BY c.request_id)
SELECT c.request_id, coalesce(h.n, 0)::BIGINT AS row_count FROM counters c LEFT JOIN hits h USING (request_id)
