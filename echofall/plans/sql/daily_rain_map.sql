-- uses: network_mosaic
SELECT *, sum(depth_mm) OVER (
    PARTITION BY cell_y, cell_x, date_trunc('month', rain_date) ORDER BY rain_date
) AS month_to_date_mm
FROM (
    SELECT slot_start::DATE AS rain_date, cell_y, cell_x, count(*) AS slots,
        count(*) FILTER (rate >= 0.1) AS wet_slots, sum(rate / 6) AS depth_mm
    FROM network_mosaic
    GROUP BY ALL
)
