SELECT site_id, volume_time, sweep_number,
    CASE WHEN num_rays IS NULL THEN 'unlisted'
        WHEN count(ray_idx) = 0 THEN 'no_gates'
        WHEN bool_or(least(ray_idx, gate_idx) < 0 OR ray_idx >= num_rays OR gate_idx >= num_gates)
            THEN 'out_of_shape'
        WHEN count(ray_idx) < num_rays::BIGINT * num_gates THEN 'incomplete' END AS problem,
    num_rays::BIGINT * num_gates AS expected_gates, count(ray_idx) AS stored_gates
FROM sweeps FULL JOIN gates USING (site_id, volume_time, sweep_number)
GROUP BY site_id, volume_time, sweep_number, num_rays, num_gates
HAVING problem IS NOT NULL
