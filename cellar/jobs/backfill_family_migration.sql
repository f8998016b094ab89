-- The entity cells, and those columns of details_v1 (mail is now email) that details_v2 lacks in any visible version.
WITH seen AS (SELECT * FROM entity_cells WHERE ts >= 0 AND ts < 9223372036854775807),
old AS (
  SELECT row_key, CASE WHEN qualifier = 'mail'::BLOB THEN 'email'::BLOB ELSE qualifier END AS qualifier, max((ts, value)) AS newest
  FROM seen WHERE family = 'details_v1' GROUP BY ALL)
SELECT DISTINCT row_key, family, qualifier, ts, value FROM entity_cells
UNION ALL
SELECT row_key, 'details_v2', qualifier, newest[1], newest[2] FROM old
ANTI JOIN (SELECT row_key, qualifier FROM seen WHERE family = 'details_v2') n USING (row_key, qualifier)
