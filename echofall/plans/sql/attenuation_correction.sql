-- uses: distinct_rays, site_settings
WITH RECURSIVE walk AS (
    SELECT site_id, volume_time, sweep_number, ray_idx, dbz,
        coalesce(max_range_km, 250) / (num_gates - 1) AS step,
        0 AS gate, NULL::DOUBLE AS corrected, 0::DOUBLE AS loss
    FROM distinct_rays LEFT JOIN site_settings USING (site_id)
    WHERE moment = 'dBZ' AND num_gates >= 2 AND len(codes) > 0
    UNION ALL
    SELECT site_id, volume_time, sweep_number, ray_idx, dbz, step, gate + 1, dbz[gate + 1] + loss,
        CASE WHEN dbz[gate + 1] > 0 AND dbz[gate + 1] <= 60
            THEN least(
                10, loss + 2 * step * 0.000167 * pow(pow(10, (dbz[gate + 1] + loss) / 10), 0.7))
            ELSE loss END
    FROM walk
    WHERE gate < len(dbz)
)
SELECT site_id, volume_time, sweep_number, ray_idx, list(corrected ORDER BY gate) AS corrected_dbz,
    arg_max(loss, gate) AS total_loss_db
FROM walk
WHERE gate > 0
GROUP BY ALL
