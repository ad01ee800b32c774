WITH intervals AS (
    SELECT site_id, volume_time AS gap_start,
        lead(volume_time) OVER (PARTITION BY site_id ORDER BY volume_time) AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM (SELECT DISTINCT site_id, volume_time FROM sweeps)
    QUALIFY gap_end IS NOT NULL
), usual AS (
    SELECT site_id, gap_seconds AS usual_seconds
    FROM intervals
    GROUP BY site_id, gap_seconds
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, gap_seconds) = 1
)
SELECT * FROM intervals JOIN usual USING (site_id) WHERE gap_seconds > 1.5 * usual_seconds
