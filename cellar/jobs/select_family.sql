-- Cells of family details_v1.
SELECT row_key, family, qualifier, ts, value FROM entity_cells WHERE family = 'details_v1'
