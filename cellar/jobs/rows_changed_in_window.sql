-- details_v2 rows with a version written in June 2025 UTC.
SELECT row_key, count(DISTINCT qualifier) AS n_changed, max(ts) AS last_ts
FROM entity_cells WHERE family = 'details_v2' AND ts >= 1748736000000 AND ts < 1751328000000
GROUP BY row_key
