-- The gates of the ray feed from -10 to 60 dBZ, with their Marshall-Palmer rate.
-- uses: ray_reflectivity
SELECT site_id, volume_time, sweep_number, ray_idx, gate_idx, rainfall_rate_mm_hr AS rate
FROM ray_reflectivity
WHERE reflectivity_dbz BETWEEN -10 AND 60
