-- uses: surface_gates
SELECT site_id, volume_time,
    floor(4 * latitude)::INT AS cell_y, floor(4 * longitude)::INT AS cell_x,
    count(*) AS gates, count(*) FILTER (rate >= 0.1) AS wet_gates, avg(rate) AS mean_rate,
    max(rate) AS max_rate
FROM surface_gates
GROUP BY ALL
