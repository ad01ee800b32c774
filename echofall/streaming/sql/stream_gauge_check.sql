-- uses: low_rays, ray_points, site_settings
WITH ends AS (
    SELECT gauge_id, site_id, coalesce(max_range_km, 250) AS full_range,
        radians(coalesce(s.lat, 22.5697)) AS site_lat,
        radians(CASE WHEN isfinite(g.lat) THEN g.lat END) AS gauge_lat,
        radians(CASE WHEN isfinite(g.lon) THEN g.lon END - coalesce(s.lon, 88.3697)) AS east
    FROM gauges g LEFT JOIN site_settings s USING (site_id)
), sights AS (
    SELECT *,
        2 * 6371 * asin(sqrt(pow(sin((gauge_lat - site_lat) / 2), 2)
            + cos(site_lat) * cos(gauge_lat) * pow(sin(east / 2), 2))) AS distance,
        (degrees(atan2(sin(east) * cos(gauge_lat),
            cos(site_lat) * sin(gauge_lat) - sin(site_lat) * cos(gauge_lat) * cos(east)
        )) + 360) % 360 AS bearing
    FROM ends
), beams AS (
    SELECT *, floor(distance * (num_gates - 1) / full_range + 0.5) AS gate_idx
    FROM sights JOIN low_rays USING (site_id)
    WHERE distance BETWEEN 1 AND full_range AND num_rays > 0
        AND ray_idx = floor(bearing * num_rays / 360 + 0.5) % num_rays
)
SELECT reading_id, gauge_id, period_start, count(*) AS rays, avg(coalesce(rate, 0)) / 6 AS radar_mm,
    rain_mm AS gauge_mm
FROM (SELECT DISTINCT * FROM gauge_readings WHERE isfinite(rain_mm) AND rain_mm >= 0)
JOIN beams USING (gauge_id)
LEFT JOIN ray_points USING (site_id, volume_time, sweep_number, ray_idx, gate_idx)
WHERE ray_time >= period_start AND ray_time < period_start + INTERVAL 10 MINUTE
GROUP BY ALL
