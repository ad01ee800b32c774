-- The rainfall table in the order of its documents, with what their metadata holds.
-- uses: rainfall_table, site_settings
SELECT rainfall_table.*,
    (row_number() OVER (
        PARTITION BY site_id, volume_time ORDER BY rainfall_rate_mm_hr DESC, ray_idx, gate_idx
    ))::INT AS place,
    count(*) OVER (PARTITION BY site_id, volume_time) AS total_points,
    coalesce(lat, 22.5697) AS radar_latitude, coalesce(lon, 88.3697) AS radar_longitude
FROM rainfall_table LEFT JOIN site_settings USING (site_id)
