-- Cells with demo:9 <= row_key < demo::.
SELECT row_key, family, qualifier, ts, value FROM entity_cells
WHERE row_key >= 'demo:9'::BLOB AND row_key < 'demo::'::BLOB
