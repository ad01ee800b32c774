-- uses: chosen_sweeps, rainfall_table
SELECT site_id, volume_time,
    CASE WHEN c.sweep_number IS NULL THEN 'no_reflectivity'
        WHEN count(ray_idx) = 0 THEN 'no_valid_data' ELSE 'ok' END AS status,
    c.sweep_number AS selected_sweep, c.elevation_angle, count(ray_idx) AS total_points,
    min(reflectivity_dbz) AS min_dbz, max(reflectivity_dbz) AS max_dbz,
    min(altitude) AS min_altitude, max(altitude) AS max_altitude,
    min(rainfall_rate_mm_hr) AS min_rate, max(rainfall_rate_mm_hr) AS max_rate,
    avg(rainfall_rate_mm_hr) AS mean_rate, median(rainfall_rate_mm_hr) AS median_rate
FROM (SELECT DISTINCT site_id, volume_time FROM sweeps)
LEFT JOIN chosen_sweeps c USING (site_id, volume_time)
LEFT JOIN rainfall_table USING (site_id, volume_time)
GROUP BY site_id, volume_time, c.sweep_number, c.elevation_angle
