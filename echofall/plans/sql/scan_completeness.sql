-- uses: named_deliveries
SELECT site_id, volume_time, bool_or(moment = 'V') AS has_v, bool_or(moment = 'W') AS has_w,
    bool_or(moment = 'dBZ') AS has_dbz, count(DISTINCT file_name) AS files, count(*) AS deliveries,
    max(received_at) AS last_received,
    floor(min(epoch_us(received_at) - epoch_us(volume_time)) FILTER (moment = 'dBZ') / 1e6)::BIGINT
        AS dbz_delay_seconds
FROM named_deliveries
WHERE volume_time IS NOT NULL
GROUP BY site_id, volume_time
