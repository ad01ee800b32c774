-- uses: low_rays
SELECT site_id, ray_idx, volume_time, sweep_number, ray_time,
    [CASE WHEN value BETWEEN -10 AND 0 THEN 0
        WHEN value BETWEEN 0 AND 60 THEN pow(pow(10, value / 10) / 200, 1 / 1.6::DOUBLE) END
        FOR value IN dbz] AS rates
FROM low_rays
WHERE len(codes) > 0
QUALIFY row_number() OVER (
    PARTITION BY site_id, ray_idx ORDER BY ray_time DESC, volume_time DESC, sweep_number) = 1
