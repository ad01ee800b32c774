SELECT site_id, volume_time::DATE AS volume_date, moment, count(DISTINCT volume_time) AS volumes,
    count(DISTINCT (volume_time, sweep_number)) AS sweeps, count(*) AS gates,
    count(*) FILTER (isfinite(reflectivity_dbz)) AS valid_gates,
    min(reflectivity_dbz) FILTER (isfinite(reflectivity_dbz)) AS min_dbz,
    max(reflectivity_dbz) FILTER (isfinite(reflectivity_dbz)) AS max_dbz,
    min(latitude) FILTER (isfinite(latitude)) AS min_latitude,
    max(latitude) FILTER (isfinite(latitude)) AS max_latitude,
    min(longitude) FILTER (isfinite(longitude)) AS min_longitude,
    max(longitude) FILTER (isfinite(longitude)) AS max_longitude
FROM gates JOIN sweeps USING (site_id, volume_time, sweep_number)
GROUP BY ALL
