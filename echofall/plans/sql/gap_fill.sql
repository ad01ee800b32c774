-- uses: adjacent_places, chosen_gates, rain_points
WITH RECURSIVE holes AS (
    SELECT site_id, volume_time, ray_idx AS own_ray, gate_idx AS own_gate
    FROM chosen_gates
    WHERE isfinite(reflectivity_dbz) AND reflectivity_dbz > 60
), around AS (
    SELECT * FROM adjacent_places SEMI JOIN holes USING (site_id, volume_time, own_ray, own_gate)
), known (site_id, volume_time, ray_idx, gate_idx, fill_round, filled_rate)
USING KEY (site_id, volume_time, ray_idx, gate_idx) AS (
    SELECT site_id, volume_time, ray_idx, gate_idx, 0, rate FROM rain_points
    UNION ALL
    SELECT a.site_id, a.volume_time, own_ray, own_gate, max(k.fill_round) + 1, avg(k.filled_rate)
    FROM around a JOIN known k USING (site_id, volume_time, ray_idx, gate_idx)
    ANTI JOIN recurring.known done ON (done.site_id, done.volume_time, done.ray_idx, done.gate_idx)
        = (a.site_id, a.volume_time, own_ray, own_gate)
    GROUP BY a.site_id, a.volume_time, own_ray, own_gate
)
SELECT *
FROM (SELECT site_id, volume_time, own_ray AS ray_idx, own_gate AS gate_idx FROM holes)
LEFT JOIN known USING (site_id, volume_time, ray_idx, gate_idx)
