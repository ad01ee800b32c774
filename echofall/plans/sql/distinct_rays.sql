-- Each ray once, with its codes converted to dBZ.
SELECT *,
    [CASE WHEN code = 0 AND zero_is_missing THEN NULL WHEN code_bits = 16 THEN code / 100
        ELSE (code - 64) / 2 END FOR code IN codes] AS dbz
FROM (SELECT DISTINCT * FROM ray_feed)
