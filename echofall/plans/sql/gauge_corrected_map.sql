-- uses: gauge_readings_merge, network_mosaic
WITH residuals AS (
    SELECT period_start, cell_y AS y, cell_x AS x, 6 * rain_mm - rate AS residual
    FROM gauge_readings_merge JOIN gauges USING (gauge_id)
    JOIN network_mosaic
        ON slot_start = period_start AND cell_y = floor(4 * lat) AND cell_x = floor(4 * lon)
), blended AS (
    SELECT slot_start, cell_y, cell_x, count(residual) AS gauges, rate AS radar_rate,
        coalesce(weighted_avg(residual, 1 / (1 + pow(y - cell_y, 2) + pow(x - cell_x, 2))), 0)
            AS shift
    FROM network_mosaic LEFT JOIN residuals
        ON period_start = slot_start AND abs(y - cell_y) <= 2 AND abs(x - cell_x) <= 2
    GROUP BY slot_start, cell_y, cell_x, rate
)
SELECT * EXCLUDE (shift),
    CASE WHEN radar_rate + shift < 1e-6 THEN 0 ELSE radar_rate + shift END AS corrected_rate
FROM blended
