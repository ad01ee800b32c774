-- uses: surface_gates, site_settings
SELECT site_id,
    (((hour(volume_time) + floor(coalesce(lon, 88.3697) / 15 + 0.5)) % 24 + 24) % 24)::INT
        AS local_hour,
    count(DISTINCT volume_time) AS volumes, count(DISTINCT volume_time::DATE) AS "days",
    avg(rate) AS mean_rate, avg((rate >= 0.1)::INT) AS wet_share,
    avg((rate >= 10)::INT) AS heavy_share
FROM surface_gates LEFT JOIN site_settings USING (site_id)
GROUP BY ALL
