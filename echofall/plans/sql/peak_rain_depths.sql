-- uses: network_mosaic
WITH running AS (
    SELECT cell_y, cell_x, own.slot_start, duration_minutes, sum(past.rate / 6) AS depth_mm
    FROM (SELECT *, unnest([10, 30, 60, 180]) AS duration_minutes FROM network_mosaic) own
    JOIN network_mosaic past USING (cell_y, cell_x)
    WHERE past.slot_start <= own.slot_start
        AND past.slot_start > own.slot_start - to_minutes(duration_minutes)
    GROUP BY ALL
)
SELECT cell_y, cell_x, year(slot_start)::INT AS rain_year, duration_minutes,
    max(depth_mm) AS max_depth_mm
FROM running
GROUP BY ALL
HAVING max_depth_mm >= 0.1
