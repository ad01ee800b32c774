-- uses: chosen_gates
SELECT site_id, ray_idx, gate_idx, count(*) AS volumes, count(strong_dbz) AS strong,
    strong / volumes AS frequency, avg(strong_dbz) AS mean_strong_dbz,
    volumes >= 5 AND 5 * strong >= 4 * volumes AS is_clutter
FROM (
    SELECT *, CASE WHEN isfinite(reflectivity_dbz) AND reflectivity_dbz >= 35
        THEN reflectivity_dbz END AS strong_dbz
    FROM chosen_gates
)
GROUP BY site_id, ray_idx, gate_idx
HAVING strong > 0
