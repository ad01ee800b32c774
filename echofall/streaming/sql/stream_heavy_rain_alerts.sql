-- uses: low_rays, ray_points
WITH triggering AS (
    SELECT site_id, ray_time, count(*) AS gates, max(rate) AS peak_rate,
        lag(ray_time) OVER (PARTITION BY site_id ORDER BY ray_time) AS previous
    FROM low_rays JOIN ray_points USING (site_id, volume_time, sweep_number, ray_idx)
    WHERE rate >= 50
    GROUP BY site_id, volume_time, sweep_number, ray_idx, ray_time
    HAVING count(*) >= 3
), numbered AS (
    SELECT *, count(*) FILTER (ray_time > previous + INTERVAL 15 MINUTE)
        OVER (PARTITION BY site_id ORDER BY ray_time) AS spell
    FROM triggering
)
SELECT site_id, min(ray_time) AS alert_start, max(ray_time) AS alert_end, count(*) AS rays,
    sum(gates)::BIGINT AS gates, max(peak_rate) AS peak_rate
FROM numbered
GROUP BY site_id, spell
