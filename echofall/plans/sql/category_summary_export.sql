-- uses: rainfall_table
SELECT site_id, volume_time, rainfall_intensity_category, rainfall_rate_mm_hr_count,
    round_even(round(COLUMNS('_(mean|min|max)$') * 1e9) / 1e6, 0) / 1e3
FROM (
    SELECT site_id, volume_time, rainfall_intensity_category,
        count(*) AS rainfall_rate_mm_hr_count,
        avg(rainfall_rate_mm_hr) AS rainfall_rate_mm_hr_mean,
        min(rainfall_rate_mm_hr) AS rainfall_rate_mm_hr_min,
        max(rainfall_rate_mm_hr) AS rainfall_rate_mm_hr_max,
        avg(reflectivity_dbz) AS reflectivity_dbz_mean,
        min(reflectivity_dbz) AS reflectivity_dbz_min,
        max(reflectivity_dbz) AS reflectivity_dbz_max,
        avg(altitude) AS altitude_mean,
        min(altitude) AS altitude_min,
        max(altitude) AS altitude_max
    FROM rainfall_table
    GROUP BY ALL
)
