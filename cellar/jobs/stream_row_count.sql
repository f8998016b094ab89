-- Distinct rows and puts per table and family among valid puts.
SELECT table_name, family, count(DISTINCT row_key) AS row_count, count(DISTINCT seq) AS put_count
FROM put_log WHERE row_key IS NOT NULL AND family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL AND ((table_name = 'entity' AND family IN ('details_v2', 'details_v1', 'audit', 'other')) OR (table_name = 'activity' AND family = 'activity')) GROUP BY table_name, family
