-- uses: point_surroundings
WITH typed AS (
    SELECT *, pow(10, reflectivity_dbz / 10) AS z,
        (z + neighbours_z) / (neighbours + 1) AS background_z,
        CASE WHEN reflectivity_dbz >= 40 OR z > 3 * background_z THEN 'convective'
            ELSE 'stratiform' END AS relation,
        CASE WHEN reflectivity_dbz <= 0 THEN 0
            WHEN relation = 'convective' THEN pow(z / 486, 1 / 1.37::DOUBLE)
            ELSE pow(z / 223, 1 / 1.53::DOUBLE) END AS r
    FROM point_surroundings
)
SELECT site_id, volume_time, ray_idx, gate_idx, background_z, relation, r AS rainfall_rate_mm_hr,
    CASE WHEN r >= 50 THEN 'Very Heavy' WHEN r >= 10 THEN 'Heavy'
        WHEN r >= 2.5 THEN 'Moderate' WHEN r >= 0.1 THEN 'Light' ELSE 'No Rain' END
        AS rainfall_intensity_category
FROM typed
