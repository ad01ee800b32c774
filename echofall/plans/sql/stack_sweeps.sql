-- uses: distinct_rays
WITH rays AS (
    SELECT *, ray_idx / num_rays AS turn
    FROM distinct_rays
    WHERE moment = 'dBZ' AND num_rays >= 1 AND num_gates >= 2
), placed AS (
    SELECT site_id, volume_time, sweep_number, ray_idx, turn, gate / (num_gates - 1) AS reach,
        dbz[gate + 1] AS value
    FROM (SELECT *, unnest(range(num_gates)) AS gate FROM rays)
), counted AS (
    SELECT * FROM placed
    QUALIFY ray_idx = min(ray_idx) OVER (PARTITION BY site_id, volume_time, sweep_number, turn)
), azimuths AS (
    SELECT DISTINCT site_id, volume_time, turn,
        (dense_rank() OVER (PARTITION BY site_id, volume_time ORDER BY turn) - 1)::INT
            AS azimuth_idx
    FROM rays
)
SELECT site_id, volume_time, sweep_number, azimuth_idx, 360 * turn AS azimuth,
    list(value ORDER BY reach) AS reflectivity
FROM (SELECT DISTINCT site_id, volume_time, sweep_number FROM rays)
JOIN azimuths USING (site_id, volume_time)
JOIN (SELECT DISTINCT site_id, volume_time, reach FROM placed) USING (site_id, volume_time)
LEFT JOIN counted USING (site_id, volume_time, sweep_number, turn, reach)
GROUP BY ALL
