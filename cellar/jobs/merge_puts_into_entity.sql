-- Entity cells with the valid entity puts applied; the greatest seq wins a coordinate.
WITH p AS (SELECT DISTINCT * FROM put_log WHERE row_key IS NOT NULL AND family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL AND ((table_name = 'entity' AND family IN ('details_v2', 'details_v1', 'audit', 'other')) OR (table_name = 'activity' AND family = 'activity')) AND table_name = 'entity'),
w AS (SELECT row_key, family, qualifier, ts, arg_max(value, seq) AS value FROM p GROUP BY ALL)
SELECT DISTINCT * FROM (
  SELECT e.row_key, e.family, e.qualifier, e.ts, e.value FROM entity_cells e
  ANTI JOIN w USING (row_key, family, qualifier, ts)
  UNION ALL SELECT row_key, family, qualifier, ts, value FROM w)
