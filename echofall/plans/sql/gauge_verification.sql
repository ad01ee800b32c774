-- uses: radar_gauge_pairs
SELECT site_id, count(*) AS pairs, sum(radar_mm) / nullif(sum(gauge_mm), 0) AS bias,
    avg(abs(radar_mm - gauge_mm)) AS mae_mm, sqrt(avg(pow(radar_mm - gauge_mm, 2))) AS rmse_mm,
    CASE WHEN count(DISTINCT radar_mm) > 1 AND count(DISTINCT gauge_mm) > 1
        THEN corr(radar_mm, gauge_mm) END AS correlation,
    count(*) FILTER (radar_mm >= 0.1 AND gauge_mm >= 0.1) AS hits,
    count(*) FILTER (radar_mm < 0.1 AND gauge_mm >= 0.1) AS misses,
    count(*) FILTER (radar_mm >= 0.1 AND gauge_mm < 0.1) AS false_alarms
FROM radar_gauge_pairs
GROUP BY site_id
