-- uses: network_mosaic
WITH wet AS (
    SELECT *, lag(slot_start) OVER (PARTITION BY cell_y, cell_x ORDER BY slot_start) AS previous
    FROM network_mosaic
    WHERE rate >= 0.1
), numbered AS (
    SELECT *, count(*) FILTER (slot_start > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY cell_y, cell_x ORDER BY slot_start) AS spell
    FROM wet
)
SELECT cell_y, cell_x, min(slot_start) AS event_start,
    max(slot_start) + INTERVAL 10 MINUTE AS event_end, count(*) AS wet_slots,
    sum(rate / 6) AS depth_mm, max(rate) AS peak_rate,
    date_diff('minute', first(previous ORDER BY slot_start), min(slot_start)) - 10
        AS minutes_since_previous
FROM numbered
GROUP BY cell_y, cell_x, spell
