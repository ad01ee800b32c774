-- uses: effective_requests, requested_points
SELECT request_id,
    CASE WHEN known IS NULL THEN 'not_found' WHEN count(rate) = 0 THEN 'no_valid_data' ELSE 'ok' END
        AS status,
    r.relation_used, format_used, count(rate) AS total_points, avg(rate) AS mean_rate,
    max(rate) AS max_rate
FROM effective_requests r
LEFT JOIN (SELECT DISTINCT site_id, volume_time, true AS known FROM sweeps)
    USING (site_id, volume_time)
LEFT JOIN requested_points USING (request_id)
GROUP BY request_id, known, r.relation_used, format_used
