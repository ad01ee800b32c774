-- uses: low_rays, ray_points
SELECT site_id, time_bucket(INTERVAL 10 MINUTE, ray_time) - to_minutes(earlier) AS window_start,
    count(*) AS points, count(*) FILTER (rate >= 0.1) AS wet_points, avg(rate) AS mean_rate,
    max(rate) AS max_rate
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM low_rays)
JOIN ray_points USING (site_id, volume_time, sweep_number, ray_idx)
WHERE received_at <= ray_time + INTERVAL 30 MINUTE
GROUP BY ALL
