-- uses: volume_echoes
SELECT site_id, volume_time, level_km, ray_idx, gate_idx, below.sweep AS sweep_below,
    above.sweep AS sweep_above,
    below.z + (above.z - below.z) * (level_km - below.km) / (above.km - below.km) AS z_linear
FROM (
    SELECT site_id, volume_time, level_km, ray_idx, gate_idx,
        first(echo ORDER BY height_km DESC, sweep_number) FILTER (height_km <= level_km) AS below,
        first(echo ORDER BY height_km, sweep_number) FILTER (height_km > level_km) AS above
    FROM (
        SELECT *, {'sweep': sweep_number, 'km': height_km, 'z': z} AS echo,
            unnest([2, 4, 6]) AS level_km
        FROM volume_echoes
    )
    GROUP BY ALL
)
WHERE below IS NOT NULL AND above IS NOT NULL
