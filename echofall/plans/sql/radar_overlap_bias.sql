-- uses: surface_gates
WITH seen AS (
    SELECT site_id, volume_time, floor(4 * latitude) AS y, floor(4 * longitude) AS x,
        avg(reflectivity_dbz) AS dbz
    FROM surface_gates
    WHERE reflectivity_dbz BETWEEN 15 AND 45
    GROUP BY ALL
)
SELECT a.site_id AS site_a, b.site_id AS site_b, count(*) AS samples,
    avg(a.dbz - b.dbz) AS mean_difference, stddev_samp(a.dbz - b.dbz) AS stddev_difference
FROM seen a JOIN seen b USING (volume_time, y, x)
WHERE a.site_id < b.site_id
GROUP BY ALL
HAVING count(*) >= 10
