-- uses: distinct_rays, ray_points
WITH lowest AS (
    SELECT site_id, volume_time, sweep_number,
        CASE WHEN isfinite(elevation) THEN elevation ELSE (sweep_number + 1) * 0.5::DOUBLE END
            AS elevation_angle,
        count(*) OVER (PARTITION BY site_id, volume_time, sweep_number) AS rays
    FROM distinct_rays
    WHERE moment = 'dBZ'
    QUALIFY row_number() OVER (
        PARTITION BY site_id, volume_time ORDER BY elevation_angle, sweep_number) = 1
)
SELECT lowest.*, count(rate) AS points, count(*) FILTER (rate >= 0.1) AS wet_points,
    avg(rate) AS mean_rate, max(rate) AS max_rate
FROM lowest LEFT JOIN ray_points USING (site_id, volume_time, sweep_number)
GROUP BY ALL
