-- uses: surface_gates
WITH near AS (
    SELECT gauge_id, latitude, longitude, 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(latitude - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)
    ))) AS distance
    FROM (SELECT DISTINCT latitude, longitude FROM surface_gates)
    JOIN (SELECT * FROM gauges WHERE isfinite(lat) AND isfinite(lon))
        ON latitude BETWEEN lat - 0.1 AND lat + 0.1
)
SELECT gauge_id, site_id, volume_time, ray_idx, gate_idx,
    CASE WHEN reflectivity_dbz BETWEEN 0 AND 60 THEN reflectivity_dbz END AS reflectivity_dbz,
    rate AS rainfall_rate_mm_hr
FROM surface_gates JOIN near USING (latitude, longitude)
WHERE distance <= 10
QUALIFY row_number() OVER (
    PARTITION BY gauge_id, site_id, volume_time ORDER BY distance, ray_idx, gate_idx) = 1
