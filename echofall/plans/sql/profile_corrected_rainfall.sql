-- uses: rain_points, volume_echoes
WITH profiles AS (
    SELECT site_id, volume_time::DATE AS day, floor(2 * echo.height_km)::INT AS layer,
        count(*) AS pairs,
        greatest(-10, least(10, avg(base.reflectivity_dbz - echo.reflectivity_dbz))) AS correction
    FROM rain_points AS base
    JOIN volume_echoes AS echo USING (site_id, volume_time, ray_idx, gate_idx)
    WHERE isfinite(base.height_km) AND base.height_km < 1 AND echo.height_km >= 1
        AND base.reflectivity_dbz >= 10 AND base.reflectivity_dbz < 35
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT point.site_id, volume_time, ray_idx, gate_idx, max(layer) AS profile_layer,
    coalesce(arg_max(pairs, layer), 0) AS pairs, max(rate) AS raw_rate,
    max(rate) * pow(10, coalesce(arg_max(correction, layer), 0) / 14) AS corrected_rate
FROM rain_points AS point
LEFT JOIN profiles ON profiles.site_id = point.site_id AND day = volume_time::DATE
    AND layer <= CASE WHEN isfinite(height_km) THEN floor(2 * height_km) END
GROUP BY ALL
