-- User rows of the activity table with a visible activity cell.
SELECT count(DISTINCT row_key) AS row_count
FROM activity_cells
WHERE family = 'activity' AND ts >= 0 AND ts < 9223372036854775807
  AND row_key >= 'user:'::BLOB AND row_key < 'user;'::BLOB
