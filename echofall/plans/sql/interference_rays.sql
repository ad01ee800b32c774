WITH powers AS (
    SELECT site_id, volume_time, sweep_number, ray_idx, gate_idx, reflectivity_dbz,
        CASE WHEN isfinite(reflectivity_dbz) THEN pow(10, reflectivity_dbz / 10) ELSE 0 END AS z,
        CASE WHEN ray_idx = 0 THEN num_rays - 1 WHEN ray_idx = num_rays - 1 THEN 0 END AS across
    FROM gates JOIN sweeps USING (site_id, volume_time, sweep_number)
    WHERE moment = 'dBZ' AND num_rays >= 3
), beside AS (
    SELECT site_id, volume_time, sweep_number, to_ray AS ray_idx, gate_idx, max(z) AS z_beside
    FROM (SELECT *, unnest([ray_idx - 1, ray_idx + 1, across]) AS to_ray FROM powers)
    GROUP BY site_id, volume_time, sweep_number, to_ray, gate_idx
)
SELECT site_id, volume_time, sweep_number, ray_idx, count(*) AS gates,
    count(*) FILTER (z > 4 * coalesce(z_beside, 0)) AS outstanding,
    max(reflectivity_dbz) FILTER (z > 4 * coalesce(z_beside, 0)) AS max_dbz
FROM powers LEFT JOIN beside USING (site_id, volume_time, sweep_number, ray_idx, gate_idx)
GROUP BY ALL
HAVING outstanding >= 5 AND 2 * outstanding >= count(*)
