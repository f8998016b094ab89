-- Valid puts that arrived more than an hour after their cell timestamp.
SELECT DISTINCT seq, table_name, row_key, ts, epoch_ms(arrival_time) - ts AS lateness_ms
FROM put_log WHERE row_key IS NOT NULL AND family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL AND ((table_name = 'entity' AND family IN ('details_v2', 'details_v1', 'audit', 'other')) OR (table_name = 'activity' AND family = 'activity')) AND epoch_ms(arrival_time) - ts > 3600000
