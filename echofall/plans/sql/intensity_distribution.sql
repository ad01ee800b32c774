-- uses: rain_points
SELECT site_id, volume_time, rainfall_intensity_category, count(*) AS points,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY site_id, volume_time) AS "percent",
    (row_number() OVER (
        PARTITION BY site_id, volume_time ORDER BY count(*) DESC, rainfall_intensity_category
    ))::INT AS place
FROM rain_points
GROUP BY site_id, volume_time, rainfall_intensity_category
