-- uses: rain_points
SELECT CASE grouping(site_id, "month") WHEN 0 THEN 'month' WHEN 1 THEN 'site' ELSE 'network' END
        AS "level",
    site_id, "month", count(*) AS points, min(rate) AS min_rate, max(rate) AS max_rate,
    avg(rate) AS mean_rate, median(rate) AS median_rate, avg(reflectivity_dbz) AS mean_dbz
FROM (SELECT *, date_trunc('month', volume_time)::DATE AS "month" FROM rain_points)
GROUP BY ROLLUP (site_id, "month")
HAVING count(*) > 0
