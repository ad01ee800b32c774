-- uses: radar_gauge_pairs
WITH fitted AS (
    SELECT site_id, gauge_mm, log10(6 * gauge_mm) AS x, mean_dbz / 10 AS y,
        regr_slope(y, x) OVER (PARTITION BY site_id) AS slope,
        regr_intercept(y, x) OVER (PARTITION BY site_id) AS intercept
    FROM radar_gauge_pairs
    WHERE gauge_mm >= 0.2 AND mean_dbz > 0
)
SELECT site_id, count(*) AS pairs, pow(10, max(intercept)) AS a, max(slope) AS b,
    10 * sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse_db
FROM fitted
GROUP BY site_id
HAVING count(*) >= 5 AND count(DISTINCT gauge_mm) >= 2
