-- uses: surface_gates
SELECT *, median(mean_rate) OVER (PARTITION BY site_id) AS site_median,
    mean_rate / nullif(site_median, 0) AS ratio, coalesce(ratio < 0.5, false) AS blocked
FROM (
    SELECT site_id, ray_idx, count(*) AS gates, avg(rate) AS mean_rate
    FROM surface_gates
    GROUP BY ALL
)
