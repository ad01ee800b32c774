-- uses: rain_points
SELECT site_id, volume_time::DATE AS volume_date,
    (row_number() OVER (
        PARTITION BY site_id, volume_date ORDER BY rate DESC, volume_time, ray_idx, gate_idx
    ))::INT AS place,
    volume_time, ray_idx, gate_idx, latitude, longitude, reflectivity_dbz,
    rate AS rainfall_rate_mm_hr
FROM rain_points
QUALIFY place <= 10
