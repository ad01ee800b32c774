-- uses: rainfall_table
SELECT * REPLACE (
    round_even(latitude, 6) AS latitude,
    round_even(longitude, 6) AS longitude,
    round_even(altitude, 1) AS altitude,
    round_even(reflectivity_dbz, 2) AS reflectivity_dbz,
    round_even(rainfall_rate_mm_hr, 3) AS rainfall_rate_mm_hr)
FROM rainfall_table
