-- uses: surface_gates, zr_relations
WITH rated AS (
    SELECT site_id, volume_time, ray_idx, gate_idx, relation,
        if(reflectivity_dbz > 0, pow(pow(10, reflectivity_dbz / 10) / a, 1 / b), 0) AS r,
        CASE WHEN r >= 50 THEN 'Very Heavy' WHEN r >= 10 THEN 'Heavy'
            WHEN r >= 2.5 THEN 'Moderate' WHEN r >= 0.1 THEN 'Light' ELSE 'No Rain' END AS category
    FROM (
        SELECT *, unnest((SELECT list(zr_relations) FROM zr_relations), recursive := true)
        FROM surface_gates
        WHERE reflectivity_dbz BETWEEN -10 AND 60
    )
)
SELECT site_id, own.relation, own.category AS rainfall_intensity_category, count(*) AS points,
    avg(own.r) AS mean_rate, max(own.r) AS max_rate,
    count(*) FILTER (own.category <> usual.category) AS reclassified
FROM rated own JOIN rated usual USING (site_id, volume_time, ray_idx, gate_idx)
WHERE usual.relation = 'marshall_palmer'
GROUP BY ALL
