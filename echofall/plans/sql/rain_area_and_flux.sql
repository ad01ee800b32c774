-- uses: rain_points
SELECT site_id, volume_time, rainfall_intensity_category, sum(area) AS area_km2,
    sum(area * rate / 3.6) AS flux_m3_s, sum(area * rate) / sum(area) AS areal_mean_rate
FROM (
    SELECT *, 2 * pi() * range_km * (range_km / gate_idx) / num_rays AS area
    FROM rain_points
    WHERE gate_idx > 0 AND isfinite(range_km) AND range_km > 0 AND num_rays > 0
)
GROUP BY ALL
