-- Cells whose key starts with demo:8:.
SELECT row_key, family, qualifier, ts, value FROM entity_cells
WHERE row_key >= 'demo:8:'::BLOB AND row_key < 'demo:8;'::BLOB
