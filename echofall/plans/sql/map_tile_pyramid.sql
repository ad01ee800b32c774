-- uses: rain_points
SELECT date_trunc('hour', volume_time) AS hour_start, zoom,
    floor(pow(2, zoom) * ((longitude + 180) / 360 - floor((longitude + 180) / 360)))::INT AS tile_x,
    floor(pow(2, zoom) * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
    count(*) AS points, avg(rate) AS mean_rate, max(rate) AS max_rate
FROM (SELECT *, unnest(range(4, 11))::INT AS zoom FROM rain_points)
WHERE rate >= 0.1 AND latitude BETWEEN -85 AND 85
GROUP BY ALL
