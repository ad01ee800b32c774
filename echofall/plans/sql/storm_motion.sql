-- uses: rain_grid
WITH wet AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, volume_time) AS wet_cells
    FROM rain_grid
    WHERE mean_rate >= 2.5
), votes AS (
    SELECT later.site_id, later.volume_time, later.cell_y - earlier.cell_y AS shift_y,
        later.cell_x - earlier.cell_x AS shift_x, count(*) AS overlap, later.wet_cells
    FROM wet later JOIN wet earlier ON later.site_id = earlier.site_id
        AND later.volume_time = earlier.volume_time + INTERVAL 30 MINUTE
    WHERE abs(shift_y) <= 3 AND abs(shift_x) <= 3
    GROUP BY ALL
)
SELECT * FROM votes
QUALIFY row_number() OVER (
    PARTITION BY site_id, volume_time
    ORDER BY overlap DESC, shift_y * shift_y + shift_x * shift_x, shift_y, shift_x) = 1
