-- uses: effective_requests, requested_points, rain_points
WITH deciding AS (
    SELECT * FROM effective_requests
    QUALIFY row_number() OVER (
        PARTITION BY site_id, volume_time ORDER BY requested_at DESC, request_id DESC) = 1
), final_points AS (
    SELECT * FROM requested_points SEMI JOIN deciding USING (request_id)
    UNION ALL
    SELECT NULL, site_id, volume_time, 'tropical', reflectivity_dbz, rate
    FROM rain_points ANTI JOIN deciding USING (site_id, volume_time)
)
SELECT site_id, volume_time,
    CASE WHEN rate >= 50 THEN 'Very Heavy' WHEN rate >= 10 THEN 'Heavy'
        WHEN rate >= 2.5 THEN 'Moderate' WHEN rate >= 0.1 THEN 'Light' ELSE 'No Rain' END
        AS rainfall_intensity_category,
    request_id, relation_used, count(*) AS points, avg(rate) AS mean_rate,
    min(reflectivity_dbz) AS min_dbz
FROM final_points
GROUP BY ALL
