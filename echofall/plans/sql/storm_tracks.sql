-- uses: chosen_sweeps, storm_points
WITH RECURSIVE successors AS (
    SELECT site_id, volume_time,
        lead(volume_time) OVER (PARTITION BY site_id ORDER BY volume_time) AS next_time
    FROM chosen_sweeps
    QUALIFY next_time <= volume_time + INTERVAL 15 MINUTE
), steps AS (
    SELECT DISTINCT earlier.cell AS a, later.cell AS b
    FROM storm_points earlier JOIN successors USING (site_id, volume_time)
    JOIN storm_points later USING (site_id, ray_idx, gate_idx)
    WHERE later.volume_time = next_time
), followed (cell, origin) AS (
    SELECT DISTINCT cell, cell FROM storm_points WHERE cell NOT IN (SELECT b FROM steps)
    UNION
    SELECT b, origin
    FROM followed JOIN (SELECT a, b FROM steps UNION ALL SELECT b, a FROM steps) ON a = cell
)
SELECT site_id, min(volume_time) AS start_time, arg_min(first_ray, cell) AS first_ray,
    arg_min(first_gate, cell) AS first_gate, max(volume_time) AS end_time,
    count(DISTINCT cell) AS cells, count(*) AS points, max(rate) AS max_rate,
    count(DISTINCT cell) FILTER (cell IN (SELECT a FROM steps GROUP BY a HAVING count(*) > 1))
        AS splits,
    count(DISTINCT cell) FILTER (cell IN (SELECT b FROM steps GROUP BY b HAVING count(*) > 1))
        AS mergers
FROM storm_points JOIN (SELECT cell, min(origin) AS track FROM followed GROUP BY cell) USING (cell)
GROUP BY site_id, track
