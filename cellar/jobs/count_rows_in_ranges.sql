-- Visible details_v2 rows in each of the sixteen ranges cut by the exact split keys
-- (empty start and stop keys mean open bounds).
WITH r AS (SELECT DISTINCT row_key FROM entity_cells),
ranked AS (SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS rank, count(*) OVER () AS n FROM r),
wanted AS (SELECT DISTINCT (k * n) // 16 AS rank FROM (SELECT DISTINCT n FROM ranked), range(1, 16) AS t(k)),
splits AS (SELECT row_number() OVER (ORDER BY rank) AS i, row_key AS split_key FROM ranked JOIN wanted USING (rank)),
bounds AS (
  SELECT i AS range_index, coalesce(lag(split_key) OVER (ORDER BY i), ''::BLOB) AS start_key, split_key AS stop_key FROM splits
  UNION ALL SELECT (SELECT count(*) FROM splits) + 1, (SELECT max(split_key) FROM splits), ''::BLOB),
visible AS (
  SELECT DISTINCT row_key FROM entity_cells
  WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807)
SELECT CAST(b.range_index AS INTEGER) AS range_index, b.start_key, b.stop_key,
       (SELECT count(*) FROM visible v
        WHERE (b.start_key = ''::BLOB OR v.row_key >= b.start_key)
          AND (b.stop_key = ''::BLOB OR v.row_key < b.stop_key))::BIGINT AS row_count
FROM bounds b
