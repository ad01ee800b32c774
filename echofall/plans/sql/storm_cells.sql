-- uses: storm_points
SELECT site_id, volume_time, first_ray, first_gate, count(*) AS points, avg(rate) AS mean_rate,
    max(rate) AS max_rate, sum(latitude * rate) / sum(rate) AS centre_latitude,
    sum(longitude * rate) / sum(rate) AS centre_longitude
FROM storm_points
GROUP BY ALL
