-- Every stored entity cell, unchanged.
SELECT row_key, family, qualifier, ts, value FROM entity_cells
