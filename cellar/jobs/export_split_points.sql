-- The exact equal-count split keys: of the sorted distinct row keys R (size N), split k is the
-- key at 0-based rank floor(k * N / 16), so exactly that many keys lie below it.
WITH r AS (SELECT DISTINCT row_key FROM entity_cells),
ranked AS (SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS rank, count(*) OVER () AS n FROM r),
wanted AS (SELECT DISTINCT (k * n) // 16 AS rank FROM (SELECT DISTINCT n FROM ranked), range(1, 16) AS t(k))
SELECT CAST(row_number() OVER (ORDER BY rank) AS INTEGER) AS split_index, row_key AS split_key
FROM ranked JOIN wanted USING (rank)
