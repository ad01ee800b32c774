-- uses: fit_zr_relation, rain_points
WITH rated AS (
    SELECT *, if(a IS NULL, 'tropical', 'fitted') AS relation,
        if(a IS NULL OR rate = 0, rate, pow(pow(10, reflectivity_dbz / 10) / a, 1 / b)) AS r
    FROM rain_points
    LEFT JOIN (SELECT * FROM fit_zr_relation WHERE a BETWEEN 15 AND 1500 AND b BETWEEN 1 AND 3)
        USING (site_id)
)
SELECT site_id, volume_time, ray_idx, gate_idx, relation, r AS rainfall_rate_mm_hr,
    CASE WHEN r >= 50 THEN 'Very Heavy' WHEN r >= 10 THEN 'Heavy'
        WHEN r >= 2.5 THEN 'Moderate' WHEN r >= 0.1 THEN 'Light' ELSE 'No Rain' END
        AS rainfall_intensity_category
FROM rated
