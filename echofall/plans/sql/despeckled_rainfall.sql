-- uses: point_surroundings, clutter_map
SELECT site_id, volume_time,
    CASE WHEN is_clutter THEN 'clutter' WHEN neighbours < 2 THEN 'speck' ELSE 'kept' END AS verdict,
    count(*) AS points, avg(rate) AS mean_rate, max(rate) AS max_rate
FROM point_surroundings LEFT JOIN clutter_map USING (site_id, ray_idx, gate_idx)
GROUP BY ALL
