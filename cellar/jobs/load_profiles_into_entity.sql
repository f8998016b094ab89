-- Entity cells with profile cells replacing every stored cell at their coordinate.
WITH p AS (
  SELECT encode('demo:' || nation_code || ':' || profile_id) AS row_key,
         CAST(floor(epoch_us(updated_at) / 1000) AS BIGINT) AS ts, * FROM profiles),
c AS (
  SELECT row_key, 'id' AS q, ts, CAST(profile_id AS VARCHAR) AS v FROM p
  UNION ALL SELECT row_key, 'name', ts, full_name FROM p
  UNION ALL SELECT row_key, 'email', ts, email FROM p
  UNION ALL SELECT row_key, 'email:work', ts, work_email FROM p
  UNION ALL SELECT row_key, 'segment', ts, segment FROM p
  UNION ALL SELECT row_key, 'phone', ts, phone FROM p
  UNION ALL SELECT row_key, 'note', ts, note FROM p),
w AS (
  SELECT row_key, 'details_v2' AS family, encode(q) AS qualifier, ts, max(encode(v)) AS value
  FROM c WHERE v IS NOT NULL GROUP BY ALL)
SELECT DISTINCT * FROM (
  SELECT e.row_key, e.family, e.qualifier, e.ts, e.value FROM entity_cells e
  ANTI JOIN w USING (row_key, family, qualifier, ts)
  UNION ALL SELECT row_key, family, qualifier, ts, value FROM w)
