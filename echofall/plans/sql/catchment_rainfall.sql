-- uses: surface_gates
WITH rings AS (
    SELECT catchment_id, [c FOR c IN outline IF isfinite(c.lon) AND isfinite(c.lat)] AS corners
    FROM catchments
), edges AS (
    SELECT catchment_id, unnest(corners) AS a, unnest(corners[2:] || corners[:1]) AS b
    FROM rings
    WHERE len(corners) >= 3
), inside AS (
    SELECT catchment_id, latitude, longitude
    FROM (SELECT DISTINCT latitude, longitude FROM surface_gates)
    JOIN edges ON latitude >= least(a.lat, b.lat) AND latitude < greatest(a.lat, b.lat)
    GROUP BY ALL
    HAVING count(*) FILTER (
        longitude < a.lon + (latitude - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)) % 2 = 1
)
SELECT catchment_id, date_trunc('hour', volume_time) AS hour_start,
    count(DISTINCT site_id) AS sites,
    count(*) AS gates, count(*) FILTER (rate >= 0.1) AS wet_gates, avg(rate) AS mean_rate,
    max(rate) AS max_rate
FROM surface_gates JOIN inside USING (latitude, longitude)
GROUP BY ALL
