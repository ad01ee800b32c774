SELECT gauge_id, period_start, reading_id, rain_mm,
    count(*) OVER (PARTITION BY gauge_id, period_start) AS versions
FROM (SELECT DISTINCT * FROM gauge_readings SEMI JOIN gauges USING (gauge_id))
QUALIFY row_number() OVER (
        PARTITION BY gauge_id, period_start ORDER BY received_at DESC, reading_id DESC) = 1
    AND isfinite(rain_mm) AND rain_mm >= 0
