-- Each volume's lowest reflectivity sweep.
SELECT *,
    CASE WHEN isfinite(elevation) THEN elevation ELSE (sweep_number + 1) * 0.5::DOUBLE END
        AS elevation_angle,
    count(*) OVER (PARTITION BY site_id, volume_time) AS candidates
FROM sweeps
WHERE moment = 'dBZ'
QUALIFY row_number() OVER (
    PARTITION BY site_id, volume_time ORDER BY elevation_angle, sweep_number) = 1
