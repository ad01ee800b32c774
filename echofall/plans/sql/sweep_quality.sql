SELECT site_id, volume_time, sweep_number, count(*) AS gates, count(dbz) AS valid_gates,
    count(dbz) / count(*) AS valid_share, min(dbz) AS min_dbz, max(dbz) AS max_dbz,
    max_dbz - min_dbz AS span_dbz, coalesce(span_dbz > 1 AND span_dbz < 100, false) AS plausible
FROM (SELECT *, CASE WHEN isfinite(reflectivity_dbz) THEN reflectivity_dbz END AS dbz FROM gates)
GROUP BY site_id, volume_time, sweep_number
