-- uses: distinct_rays
SELECT *, pow(10, reflectivity_dbz / 10) AS z_linear,
    CASE WHEN reflectivity_dbz > 0 THEN pow(z_linear / 200, 1 / 1.6::DOUBLE) ELSE 0 END
        AS rainfall_rate_mm_hr
FROM (
    SELECT site_id, volume_time, sweep_number, ray_idx,
        (generate_subscripts(dbz, 1) - 1)::INT AS gate_idx, unnest(dbz) AS reflectivity_dbz
    FROM distinct_rays
    WHERE moment = 'dBZ'
)
