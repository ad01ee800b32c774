-- Each listed radar's settings, null where they are not finite.
SELECT site_id,
    CASE WHEN isfinite(lat) THEN lat END AS lat,
    CASE WHEN isfinite(lon) THEN lon END AS lon,
    CASE WHEN isfinite(alt) THEN alt END AS alt,
    CASE WHEN isfinite(max_range_km) THEN max_range_km END AS max_range_km
FROM radar_sites
