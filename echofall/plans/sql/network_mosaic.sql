-- uses: rain_grid
SELECT slot_start, cell_y, cell_x, count(*) AS sites, sum(mean_rate * gates) / sum(gates) AS rate,
    max(max_rate) AS max_rate, first(site_id ORDER BY gates DESC, site_id) AS main_site
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, volume_time) AS slot_start
    FROM rain_grid
    QUALIFY volume_time = max(volume_time) OVER (PARTITION BY site_id, slot_start)
)
GROUP BY ALL
