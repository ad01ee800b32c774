-- The gates of all reflectivity sweeps with a height and an echo from -10 to 60 dBZ.
SELECT gates.*, pow(10, reflectivity_dbz / 10) AS z
FROM gates JOIN sweeps USING (site_id, volume_time, sweep_number)
WHERE moment = 'dBZ' AND reflectivity_dbz BETWEEN -10 AND 60 AND isfinite(height_km)
