-- uses: volume_echoes
SELECT *, echoes / sum(echoes) OVER (PARTITION BY site_id, layer) AS share,
    sum(echoes) OVER (PARTITION BY site_id, layer ORDER BY dbz_bin)
        / sum(echoes) OVER (PARTITION BY site_id, layer) AS cumulative_share
FROM (
    SELECT site_id, floor(2 * height_km)::INT AS layer,
        5 * floor(reflectivity_dbz / 5)::INT AS dbz_bin, count(*) AS echoes
    FROM volume_echoes
    GROUP BY ALL
)
