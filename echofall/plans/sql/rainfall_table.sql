-- uses: rain_points, site_settings
SELECT site_id, volume_time, ray_idx, gate_idx, latitude, longitude,
    coalesce(alt, 30) + 111000 * sqrt(
        pow(latitude - coalesce(lat, 22.5697), 2) + pow(longitude - coalesce(lon, 88.3697), 2)
    ) * tan(radians(elevation_angle)) AS altitude,
    reflectivity_dbz, sweep_number, elevation_angle, rate AS rainfall_rate_mm_hr,
    rainfall_intensity_category, coalesce(sweep_time, volume_time) AS "timestamp"
FROM rain_points LEFT JOIN site_settings USING (site_id)
