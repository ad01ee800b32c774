-- uses: chosen_sweeps
SELECT site_id, volume_time, sweep_number, elevation_angle,
    NOT coalesce(isfinite(elevation), false) AS angle_assumed, candidates
FROM chosen_sweeps
