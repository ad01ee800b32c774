-- uses: rain_points
SELECT row_number() OVER (ORDER BY rate DESC, site_id, volume_time, ray_idx, gate_idx) AS place,
    site_id, volume_time, ray_idx, gate_idx, rate AS rainfall_rate_mm_hr,
    cume_dist() OVER (ORDER BY rate DESC) AS exceedance
FROM rain_points
