-- uses: rainfall_run_report, intensity_distribution, site_settings
SELECT site_id, volume_time, status, selected_sweep, elevation_angle, total_points, median_rate,
    total_points AS csv_rows, total_points AS summary_points,
    round_even(max_altitude, 1) AS csv_max_altitude,
    rainfall_intensity_category AS main_category, "percent" AS main_percent,
    'tropical' AS zr_relation, 0::DOUBLE AS min_reflectivity, 60::DOUBLE AS max_reflectivity,
    coalesce(lat, 22.5697) AS radar_latitude, coalesce(lon, 88.3697) AS radar_longitude,
    coalesce(alt, 30) AS radar_altitude, coalesce(site.max_range_km, 250) AS max_range_km,
    list_filter([
        if(lat IS NULL, 'lat', NULL), if(lon IS NULL, 'lon', NULL), if(alt IS NULL, 'alt', NULL),
        if(site.max_range_km IS NULL, 'max_range_km', NULL)
    ], lambda setting: setting IS NOT NULL) AS defaults_used
FROM rainfall_run_report
LEFT JOIN (SELECT * FROM intensity_distribution WHERE place = 1) USING (site_id, volume_time)
LEFT JOIN site_settings site USING (site_id)
