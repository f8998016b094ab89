-- Every visible cell row that is not the first copy of its cell's latest version.
WITH v AS (SELECT * FROM entity_cells WHERE ts >= 0 AND ts < 9223372036854775807),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS pos FROM v)
SELECT row_key, family, qualifier, ts, value FROM r WHERE pos > 1
