-- uses: volume_echoes
SELECT site_id, volume_time, ray_idx, gate_idx, count(*) AS echoes,
    max(reflectivity_dbz) AS max_dbz,
    first(height_km ORDER BY reflectivity_dbz DESC, height_km) AS max_height_km,
    max(height_km) FILTER (reflectivity_dbz >= 18) AS echo_top_km,
    coalesce(sum(liquid), 0) AS vil_kg_m2
FROM (
    SELECT *, 0.00344 * pow((z + lag(z) OVER upwards) / 2, 4 / 7)
        * (height_km - lag(height_km) OVER upwards) AS liquid
    FROM volume_echoes
    WINDOW upwards AS (
        PARTITION BY site_id, volume_time, ray_idx, gate_idx ORDER BY height_km, sweep_number)
)
GROUP BY ALL
