-- uses: chosen_sweeps
SELECT site_id,
    CASE WHEN moment IS NULL THEN 'other_sweep'
        WHEN reflectivity_dbz IS NULL OR isnan(reflectivity_dbz) THEN 'no_data'
        WHEN isinf(reflectivity_dbz) THEN 'infinite'
        WHEN reflectivity_dbz < -10 THEN 'below_band'
        WHEN reflectivity_dbz > 60 THEN 'above_band'
        WHEN (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE THEN 'no_position'
        WHEN reflectivity_dbz <= 0 THEN 'kept_dry' ELSE 'kept_rain' END AS outcome,
    count(*) AS gates, count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share
FROM gates LEFT JOIN chosen_sweeps USING (site_id, volume_time, sweep_number)
GROUP BY site_id, outcome
