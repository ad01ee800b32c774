-- Each point with the number of points that touch it and the sum of their linear reflectivity.
-- uses: adjacent_places, rain_points
SELECT rain_points.*, coalesce(n, 0) AS neighbours, coalesce(z, 0) AS neighbours_z
FROM rain_points LEFT JOIN (
    SELECT site_id, volume_time, own_ray AS ray_idx, own_gate AS gate_idx, count(*) AS n,
        sum(pow(10, reflectivity_dbz / 10)) AS z
    FROM adjacent_places JOIN rain_points USING (site_id, volume_time, ray_idx, gate_idx)
    GROUP BY site_id, volume_time, own_ray, own_gate
) USING (site_id, volume_time, ray_idx, gate_idx)
