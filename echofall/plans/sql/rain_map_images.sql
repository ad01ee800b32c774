-- Rounding the bearing makes that of a pixel on a diagonal exact.
-- uses: chosen_sweeps, rain_points
WITH pixels AS (
    SELECT x, y, sqrt(pow(x - 127.5, 2) + pow(127.5 - y, 2)) / 128 AS reach,
        round(degrees(atan2(x - 127.5, 127.5 - y)) + 360, 10) % 360 AS bearing
    FROM range(256) AS across(x), range(256) AS down(y)
), shown AS (
    SELECT site_id, volume_time, x, y,
        floor(bearing * num_rays / 360 + 0.5)::BIGINT % num_rays AS ray_idx,
        CASE WHEN reach <= 1 THEN floor(reach * (num_gates - 1) + 0.5)::BIGINT END AS gate_idx
    FROM chosen_sweeps, pixels
    WHERE num_rays >= 1 AND num_gates >= 2
)
SELECT site_id, volume_time, coalesce(rainfall_intensity_category, 'None') AS category,
    count(*) AS pixels, avg(x) AS mean_x, avg(y) AS mean_y
FROM shown LEFT JOIN rain_points USING (site_id, volume_time, ray_idx, gate_idx)
GROUP BY ALL
