-- uses: distinct_rays
SELECT site_id, volume_time, sweep_number, rays, expected_rays,
    [ray::INT FOR ray IN range(expected_rays) IF NOT list_contains(arrived, ray)] AS missing_rays,
    short_rays, late_rays, CASE WHEN len(missing_rays) = 0 THEN last_received END AS completed_at
FROM (
    SELECT site_id, volume_time, sweep_number, count(*) AS rays, max(num_rays) AS expected_rays,
        list(ray_idx) AS arrived, max(received_at) AS last_received,
        count(*) FILTER (codes IS NULL OR len(codes) < num_gates) AS short_rays,
        count(*) FILTER (received_at > ray_time + INTERVAL 10 MINUTE) AS late_rays
    FROM distinct_rays
    GROUP BY ALL
)
