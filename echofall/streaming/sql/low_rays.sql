-- The distinct reflectivity rays near the ground.
-- uses: distinct_rays
SELECT * FROM distinct_rays WHERE moment = 'dBZ' AND (elevation IS NULL OR elevation <= 1)
