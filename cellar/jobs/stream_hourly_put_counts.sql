-- Valid puts and rows per table in hourly arrival windows (UTC).
SELECT table_name, time_bucket(INTERVAL 1 HOUR, arrival_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(DISTINCT seq) AS puts, count(DISTINCT row_key) AS rows
FROM put_log WHERE row_key IS NOT NULL AND family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL AND ((table_name = 'entity' AND family IN ('details_v2', 'details_v1', 'audit', 'other')) OR (table_name = 'activity' AND family = 'activity')) GROUP BY ALL
