-- Newest version of every cell written by a valid put.
SELECT table_name, row_key, family, qualifier, max(ts) AS ts, arg_max(value, (ts, value)) AS value
FROM put_log WHERE row_key IS NOT NULL AND family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL AND ((table_name = 'entity' AND family IN ('details_v2', 'details_v1', 'audit', 'other')) OR (table_name = 'activity' AND family = 'activity'))
GROUP BY table_name, row_key, family, qualifier
