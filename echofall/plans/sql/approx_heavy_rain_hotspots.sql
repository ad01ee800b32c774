-- uses: rain_points
SELECT floor(4 * latitude)::INT AS cell_y, floor(4 * longitude)::INT AS cell_x,
    count(*) AS estimated_points, (sum(count(*)) OVER ())::BIGINT AS total_points
FROM rain_points
WHERE rate >= 10
GROUP BY cell_y, cell_x
QUALIFY estimated_points > 0.002 * total_points
