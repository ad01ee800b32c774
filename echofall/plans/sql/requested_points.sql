-- Each request's points under its own band and relation.
-- uses: effective_requests, surface_gates, zr_relations
SELECT request_id, site_id, volume_time, relation_used, reflectivity_dbz,
    CASE WHEN reflectivity_dbz > 0 THEN pow(pow(10, reflectivity_dbz / 10) / a, 1 / b) ELSE 0 END
        AS rate
FROM effective_requests
JOIN surface_gates USING (site_id, volume_time)
JOIN zr_relations ON relation = relation_used
WHERE isfinite(reflectivity_dbz) AND reflectivity_dbz BETWEEN low AND high AND NOT isnan(high)
