-- uses: gauge_readings_merge, point_rainfall
SELECT gauge_id, period_start, site_id, count(*) AS volumes, rain_mm AS gauge_mm,
    avg(rainfall_rate_mm_hr) / 6 AS radar_mm, avg(reflectivity_dbz) AS mean_dbz
FROM gauge_readings_merge JOIN gauges USING (gauge_id) JOIN point_rainfall USING (gauge_id, site_id)
WHERE volume_time >= period_start AND volume_time < period_start + INTERVAL 10 MINUTE
GROUP BY ALL
