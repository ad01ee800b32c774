-- uses: rain_grid, advection_nowcast
WITH cases AS (
    SELECT site_id, seen.mean_rate AS observed, earlier.mean_rate AS persistence,
        coalesce(forecast_rate, 0) AS advection
    FROM rain_grid seen
    JOIN (SELECT * REPLACE (volume_time + INTERVAL 30 MINUTE AS volume_time) FROM rain_grid) earlier
        USING (site_id, volume_time, cell_y, cell_x)
    LEFT JOIN (SELECT * REPLACE (valid_time AS volume_time) FROM advection_nowcast)
        USING (site_id, volume_time, cell_y, cell_x)
), forecasts AS (
    SELECT *, unnest(['persistence', 'advection']) AS method,
        unnest([persistence, advection]) AS forecast
    FROM cases
), by_class AS (
    SELECT *, unnest(['Light', 'Moderate', 'Heavy', 'Very Heavy']) AS threshold_class,
        unnest([0.1, 2.5, 10, 50]::DOUBLE[]) AS threshold,
        greatest(observed, persistence, advection) AS wettest
    FROM forecasts
)
SELECT site_id, method, threshold_class, threshold, count(*) AS cases,
    count(*) FILTER (forecast >= threshold AND observed >= threshold) AS hits,
    count(*) FILTER (forecast < threshold AND observed >= threshold) AS misses,
    count(*) FILTER (forecast >= threshold AND observed < threshold) AS false_alarms,
    hits / nullif(hits + misses + false_alarms, 0) AS csi,
    avg(abs(forecast - observed)) FILTER (wettest >= threshold) AS mae,
    sqrt(avg(pow(forecast - observed, 2)) FILTER (wettest >= threshold)) AS rmse
FROM by_class
GROUP BY site_id, method, threshold_class, threshold
