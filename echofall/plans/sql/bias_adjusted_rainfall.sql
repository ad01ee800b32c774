-- uses: chosen_sweeps, radar_gauge_pairs, rain_points
WITH factors AS (
    SELECT v.site_id, volume_time, count(gauge_id) AS pairs,
        CASE WHEN count(gauge_id) >= 5 THEN sum(gauge_mm) / sum(radar_mm) ELSE 1 END AS factor
    FROM chosen_sweeps v
    LEFT JOIN radar_gauge_pairs p ON p.site_id = v.site_id AND gauge_mm >= 0.1 AND radar_mm >= 0.1
        AND volume_time - period_start BETWEEN INTERVAL 10 MINUTE AND INTERVAL 60 MINUTE
    GROUP BY v.site_id, volume_time
)
SELECT site_id, volume_time, ray_idx, gate_idx, pairs, factor, r AS adjusted_rate,
    CASE WHEN r >= 50 THEN 'Very Heavy' WHEN r >= 10 THEN 'Heavy'
        WHEN r >= 2.5 THEN 'Moderate' WHEN r >= 0.1 THEN 'Light' ELSE 'No Rain' END
        AS adjusted_category
FROM (SELECT *, rate * factor AS r FROM rain_points JOIN factors USING (site_id, volume_time))
