-- uses: document_points
SELECT site_id, volume_time, total_points, radar_latitude, radar_longitude, elevation_angle,
    sweep_number, min(reflectivity_dbz) AS min_dbz, max(reflectivity_dbz) AS max_dbz,
    avg(reflectivity_dbz) AS mean_dbz, min(rainfall_rate_mm_hr) AS min_mm_hr,
    max(rainfall_rate_mm_hr) AS max_mm_hr, avg(rainfall_rate_mm_hr) AS mean_mm_hr,
    count(*) FILTER (rainfall_intensity_category = 'No Rain') AS no_rain,
    count(*) FILTER (rainfall_intensity_category = 'Light') AS light,
    count(*) FILTER (rainfall_intensity_category = 'Moderate') AS moderate,
    count(*) FILTER (rainfall_intensity_category = 'Heavy') AS heavy,
    count(*) FILTER (rainfall_intensity_category = 'Very Heavy') AS very_heavy,
    list(rainfall_rate_mm_hr ORDER BY place) FILTER (place <= 10) AS sample_rates
FROM document_points
GROUP BY ALL
