SELECT site_id, volume_time, sweep_number, floor(ray_idx / 2)::INT AS ray_block,
    floor(gate_idx / 2)::INT AS gate_block, count(*) AS gates,
    count(*) FILTER (isfinite(reflectivity_dbz)) AS valid_gates,
    avg(pow(10, reflectivity_dbz / 10)) FILTER (isfinite(reflectivity_dbz)) AS mean_z,
    max(reflectivity_dbz) FILTER (isfinite(reflectivity_dbz)) AS max_dbz
FROM gates JOIN sweeps USING (site_id, volume_time, sweep_number)
WHERE moment = 'dBZ' AND isfinite(range_km) AND range_km <= 150
GROUP BY ALL
