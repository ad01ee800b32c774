-- uses: radar_gauge_pairs, point_rainfall, surface_gates
WITH hail AS (
    SELECT gauge_id, site_id, volume_time
    FROM point_rainfall JOIN surface_gates AS gate USING (site_id, volume_time, ray_idx, gate_idx)
    WHERE isfinite(gate.reflectivity_dbz) AND gate.reflectivity_dbz > 60
), judged AS (
    SELECT *,
        radar_mm >= 0.1 AND period_start > coalesce(
            max(period_start) FILTER (gauge_mm > 0) OVER (PARTITION BY gauge_id), '-infinity'
        ) AS missed,
        row_number() OVER (PARTITION BY gauge_id ORDER BY period_start DESC) <= 1000
        AND gauge_mm >= 20 AND gauge_mm > 10 * radar_mm AND NOT EXISTS (
            FROM hail
            WHERE hail.gauge_id = pair.gauge_id AND hail.site_id = pair.site_id
                AND volume_time >= period_start AND volume_time < period_start + INTERVAL 10 MINUTE
        ) AS spike
    FROM radar_gauge_pairs AS pair
)
SELECT gauge_id, site_id, count(*) AS pairs, sum(gauge_mm) AS gauge_total_mm,
    sum(radar_mm) AS radar_total_mm, count(*) FILTER (spike) AS spikes,
    CASE WHEN count(*) FILTER (missed) >= 3 AND sum(radar_mm) FILTER (missed) >= 1
        THEN min(period_start) FILTER (missed) END AS stuck_since,
    CASE WHEN stuck_since IS NOT NULL THEN 'stuck'
        WHEN spikes >= 2 AND 100 * spikes >= least(pairs, 1000) THEN 'erratic'
        ELSE 'sound' END AS verdict
FROM judged
GROUP BY gauge_id, site_id
