-- uses: rain_grid, storm_motion
WITH moved AS (
    SELECT site_id, volume_time, cell_y + coalesce(shift_y, 0) AS cell_y,
        cell_x + coalesce(shift_x, 0) AS cell_x, volume_time + INTERVAL 30 MINUTE AS valid_time,
        mean_rate AS forecast_rate
    FROM rain_grid LEFT JOIN storm_motion USING (site_id, volume_time)
    WHERE mean_rate >= 0.1
)
SELECT moved.*, still.mean_rate AS persistence_rate, seen.mean_rate AS observed_rate
FROM moved
LEFT JOIN rain_grid still USING (site_id, volume_time, cell_y, cell_x)
LEFT JOIN (SELECT * RENAME (volume_time AS valid_time) FROM rain_grid) seen
    USING (site_id, valid_time, cell_y, cell_x)
