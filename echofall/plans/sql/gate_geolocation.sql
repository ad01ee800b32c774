-- uses: distinct_rays, site_settings
WITH expanded AS (
    SELECT site_id, volume_time, sweep_number, ray_idx, num_rays, num_gates,
        unnest(range(num_gates))::INT AS gate_idx,
        radians(CASE WHEN isfinite(elevation) THEN elevation ELSE 0.5 END) AS tilt,
        radians(coalesce(lat, 22.5697)) AS site_lat, coalesce(lon, 88.3697) AS site_lon,
        coalesce(max_range_km, 250) AS full_range
    FROM distinct_rays LEFT JOIN site_settings USING (site_id)
    WHERE num_rays >= 1 AND num_gates >= 2
), measured AS (
    SELECT *, ray_idx * 360::DOUBLE / num_rays AS azimuth,
        gate_idx * full_range / (num_gates - 1) AS range_km,
        range_km * cos(tilt) AS ground_range_km, ground_range_km / 6371 AS arc,
        asin(sin(site_lat) * cos(arc) + cos(site_lat) * sin(arc) * cos(radians(azimuth))) AS north
    FROM expanded
)
SELECT site_id, volume_time, sweep_number, ray_idx, gate_idx, azimuth, range_km, ground_range_km,
    range_km * sin(tilt) + range_km * range_km / (2 * 6371) AS height_km,
    degrees(north) AS latitude,
    site_lon + degrees(atan2(
        sin(radians(azimuth)) * sin(arc) * cos(site_lat), cos(arc) - sin(site_lat) * sin(north)
    )) AS longitude
FROM measured
