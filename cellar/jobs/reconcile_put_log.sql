-- Deliveries per UTC day; each distinct put counts under the first rule that it breaks, or as accepted.
WITH puts AS (
  SELECT any_value(arrival_time) AS arrival_time, count(*) AS times,
    CASE WHEN bool_or(row_key IS NULL OR family IS NULL OR qualifier IS NULL OR value IS NULL) THEN 'null'
         WHEN NOT bool_or(coalesce(table_name IN ('entity', 'activity'), false)) THEN 'table'
         WHEN NOT bool_or((table_name = 'entity' AND family IN ('details_v2', 'details_v1', 'audit', 'other')) OR (table_name = 'activity' AND family = 'activity')) THEN 'family'
         ELSE 'accepted' END AS state
  FROM put_log GROUP BY seq)
SELECT CAST(arrival_time AS DATE) AS arrival_date, CAST(sum(times) AS BIGINT), CAST(sum(times - 1) AS BIGINT), count(*) FILTER (state = 'accepted'),
  count(*) FILTER (state = 'null'), count(*) FILTER (state = 'table'), count(*) FILTER (state = 'family')
FROM puts GROUP BY ALL
