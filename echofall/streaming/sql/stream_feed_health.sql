SELECT site_id, time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start, count(*) AS rays,
    sum(messages - 1)::BIGINT AS copies, count(*) FILTER (delay > 600) AS late_rays,
    avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (
    SELECT site_id, volume_time, sweep_number, ray_idx, received_at,
        (epoch_us(received_at) - epoch_us(ray_time)) / 1e6 AS delay, count(*) AS messages
    FROM ray_feed
    GROUP BY ALL
)
GROUP BY ALL
