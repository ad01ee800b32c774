-- uses: document_points
SELECT site_id, volume_time, place AS feature_no, longitude, latitude,
    round_even(reflectivity_dbz, 2) AS reflectivity_dbz,
    round_even(rainfall_rate_mm_hr, 3) AS rainfall_rate_mm_hr,
    rainfall_intensity_category AS intensity_category,
    round_even(elevation_angle, 2) AS elevation_angle, sweep_number,
    strftime("timestamp", '%Y-%m-%dT%H:%M:%S') AS "timestamp",
    total_points, radar_latitude, radar_longitude
FROM document_points
