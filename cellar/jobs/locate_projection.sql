-- The name and email cells of details_v2.
SELECT row_key, family, qualifier, ts, value FROM entity_cells
WHERE family = 'details_v2' AND qualifier IN ('name'::BLOB, 'email'::BLOB) AND ts >= 0 AND ts < 9223372036854775807
