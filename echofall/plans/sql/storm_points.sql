-- The heavy points, each with the first point of the storm cell it belongs to.
-- uses: adjacent_places, rain_points
WITH RECURSIVE heavy AS (
    SELECT *, row_number() OVER (ORDER BY site_id, volume_time, ray_idx, gate_idx) AS id
    FROM rain_points
    WHERE rate >= 10
), links AS (
    SELECT own.id AS a, other.id AS b
    FROM adjacent_places p
    JOIN heavy other USING (site_id, volume_time, ray_idx, gate_idx)
    JOIN heavy own ON own.site_id = p.site_id AND own.volume_time = p.volume_time
        AND own.ray_idx = own_ray AND own.gate_idx = own_gate
), reached (id, origin) AS (
    SELECT id, id FROM heavy WHERE id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE b > origin
)
SELECT own.*, origin AS cell, leader.ray_idx AS first_ray, leader.gate_idx AS first_gate
FROM heavy own
JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
JOIN heavy leader ON leader.id = origin
