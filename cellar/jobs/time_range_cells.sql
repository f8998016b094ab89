-- Versions written in March 2025 UTC.
SELECT row_key, family, qualifier, ts, value FROM entity_cells
WHERE ts >= 1740787200000 AND ts < 1743465600000
