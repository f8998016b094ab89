-- Rows of details_v2 having and lacking each core column.
WITH r AS (
  SELECT row_key,
         bool_or(qualifier = 'id'::BLOB) AS h_id, bool_or(qualifier = 'name'::BLOB) AS h_name,
         bool_or(qualifier = 'email'::BLOB) AS h_email, bool_or(qualifier = 'segment'::BLOB) AS h_segment,
         bool_or(qualifier = 'phone'::BLOB) AS h_phone
  FROM entity_cells WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807 GROUP BY row_key),
n AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE h_id) AS c_id, count(*) FILTER (WHERE h_name) AS c_name,
             count(*) FILTER (WHERE h_email) AS c_email, count(*) FILTER (WHERE h_segment) AS c_segment,
             count(*) FILTER (WHERE h_phone) AS c_phone FROM r)
SELECT 'id' AS qualifier, c_id AS rows_with, total - c_id AS rows_without FROM n
UNION ALL SELECT 'name', c_name, total - c_name FROM n
UNION ALL SELECT 'email', c_email, total - c_email FROM n
UNION ALL SELECT 'segment', c_segment, total - c_segment FROM n
UNION ALL SELECT 'phone', c_phone, total - c_phone FROM n
