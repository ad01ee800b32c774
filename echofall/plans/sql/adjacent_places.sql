-- For each gate of the chosen sweeps, the other places that touch it; the circle closes at north.
-- uses: chosen_gates
SELECT DISTINCT site_id, volume_time, ray_idx AS own_ray, gate_idx AS own_gate,
    to_ray AS ray_idx, to_gate AS gate_idx
FROM (
    SELECT *, unnest([gate_idx - 1, gate_idx, gate_idx + 1]) AS to_gate
    FROM (
        SELECT site_id, volume_time, ray_idx, gate_idx, unnest([
            ray_idx - 1, ray_idx, ray_idx + 1,
            CASE WHEN ray_idx = 0 THEN num_rays - 1 END,
            CASE WHEN ray_idx = num_rays - 1 THEN 0 END
        ]) AS to_ray
        FROM chosen_gates
    )
) AS own
WHERE to_ray IS NOT NULL AND (to_ray <> own.ray_idx OR to_gate <> own.gate_idx)
