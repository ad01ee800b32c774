-- Each request once, with defaults filled in.
-- uses: zr_relations
SELECT DISTINCT request_id, site_id, volume_time, requested_at,
    coalesce(min_reflectivity, -10) AS low, coalesce(max_reflectivity, 60) AS high,
    coalesce(relation, 'marshall_palmer') AS relation_used,
    CASE WHEN format_type IN ('geojson', 'summary') THEN format_type ELSE 'records' END
        AS format_used
FROM rain_requests LEFT JOIN zr_relations ON zr_relation = relation
