-- uses: chosen_sweeps, rain_points
WITH holds AS (
    SELECT site_id, volume_time, date_trunc('hour', volume_time) AS first_hour, least(
        lead(volume_time) OVER (PARTITION BY site_id ORDER BY volume_time),
        volume_time + INTERVAL 15 MINUTE
    ) AS held_until
    FROM chosen_sweeps
), spans AS (
    SELECT site_id, volume_time, hour_start,
        epoch_us(least(held_until, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(volume_time, hour_start)) AS held,
        sum(held) OVER (PARTITION BY site_id, hour_start) / 6e7 AS covered_minutes
    FROM (SELECT *, unnest([first_hour, first_hour + INTERVAL 1 HOUR]) AS hour_start FROM holds)
    WHERE held > 0
)
SELECT site_id, hour_start, ray_idx, gate_idx, sum(rate * held / 3.6e9) AS depth_mm, covered_minutes
FROM rain_points JOIN spans USING (site_id, volume_time)
GROUP BY ALL
HAVING depth_mm > 0
