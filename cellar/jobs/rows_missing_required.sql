-- details_v2 rows lacking id, name or email.
WITH r AS (
  SELECT row_key, bool_or(qualifier = 'id'::BLOB) AS h_id, bool_or(qualifier = 'name'::BLOB) AS h_name,
         bool_or(qualifier = 'email'::BLOB) AS h_email
  FROM entity_cells WHERE family = 'details_v2' AND ts >= 0 AND ts < 9223372036854775807 GROUP BY row_key)
SELECT row_key,
       list_filter([CASE WHEN NOT h_id THEN 'id' END, CASE WHEN NOT h_name THEN 'name' END,
                    CASE WHEN NOT h_email THEN 'email' END], lambda x: x IS NOT NULL) AS missing
FROM r WHERE NOT (h_id AND h_name AND h_email)
