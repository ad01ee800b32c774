-- uses: named_deliveries
SELECT file_id, site_id, file_name, volume_time, moment, octet_length(content) AS size_bytes,
    (row_number() OVER arrivals)::INT AS delivery,
    lead(file_id) OVER arrivals IS NULL AS is_newest,
    coalesce(content = lag(content) OVER arrivals, false) AS same_as_previous
FROM named_deliveries
WINDOW arrivals AS (PARTITION BY site_id, file_name ORDER BY received_at, file_id)
