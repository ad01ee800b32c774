-- uses: rainfall_table, site_settings
SELECT site_id, floor(range_km / 25)::INT AS ring, count(*) AS points,
    avg(altitude) AS mean_altitude,
    avg(1000 * height_km + coalesce(alt, 30)) AS mean_beam_altitude,
    count(*) FILTER (abs(altitude - (1000 * height_km + coalesce(alt, 30))) > 500) AS points_off
FROM rainfall_table
JOIN gates USING (site_id, volume_time, sweep_number, ray_idx, gate_idx)
LEFT JOIN site_settings USING (site_id)
WHERE isfinite(range_km) AND isfinite(height_km)
GROUP BY ALL
