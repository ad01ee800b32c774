-- uses: document_points
SELECT site_id, volume_time, ray_idx, gate_idx, round_even(latitude, 6) AS latitude,
    round_even(longitude, 6) AS longitude, altitude,
    round_even(reflectivity_dbz, 2) AS reflectivity_dbz, sweep_number, elevation_angle,
    round_even(rainfall_rate_mm_hr, 3) AS rainfall_rate_mm_hr, rainfall_intensity_category,
    "timestamp", place AS record_no, total_points
FROM document_points
