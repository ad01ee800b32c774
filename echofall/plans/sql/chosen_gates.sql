-- All gates of the chosen sweeps, whatever their values.
-- uses: chosen_sweeps
SELECT * FROM gates JOIN chosen_sweeps USING (site_id, volume_time, sweep_number)
