-- The surface gates with an echo from 0 to 60 dBZ, with their intensity class.
-- uses: surface_gates
SELECT *,
    CASE WHEN rate >= 50 THEN 'Very Heavy' WHEN rate >= 10 THEN 'Heavy'
        WHEN rate >= 2.5 THEN 'Moderate' WHEN rate >= 0.1 THEN 'Light' ELSE 'No Rain' END
        AS rainfall_intensity_category
FROM surface_gates
WHERE reflectivity_dbz BETWEEN 0 AND 60
