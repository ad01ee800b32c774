-- The located gates of the chosen sweeps with their tropical rain rate; 0 outside the band.
-- uses: chosen_gates
SELECT *,
    CASE WHEN reflectivity_dbz > 0 AND reflectivity_dbz <= 60
        THEN pow(pow(10, reflectivity_dbz / 10) / 300, 1 / 1.4::DOUBLE) ELSE 0 END AS rate
FROM chosen_gates
WHERE isfinite(latitude) AND isfinite(longitude)
