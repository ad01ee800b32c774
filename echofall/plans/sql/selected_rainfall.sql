-- uses: chosen_sweeps, rainfall_table
SELECT 'scan' AS selection, * FROM rainfall_table
SEMI JOIN (SELECT * FROM chosen_sweeps ORDER BY volume_time DESC, site_id LIMIT 1)
    USING (site_id, volume_time)
UNION ALL
SELECT 'day', * FROM rainfall_table
WHERE volume_time::DATE = (
    SELECT volume_time::DATE FROM chosen_sweeps GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
UNION ALL
SELECT 'radar', * FROM rainfall_table
WHERE site_id = (SELECT site_id FROM chosen_sweeps GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
