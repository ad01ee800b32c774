-- The deliveries with the time and moment in their names; null for a bad name.
SELECT *,
    CASE WHEN regexp_full_match(file_name, '[0-9]{12}[0-5][0-9]{3}(V|W|dBZ)\.vol')
            AND file_name NOT LIKE '0000%'
        THEN try_strptime(file_name[:14], '%Y%m%d%H%M%S') END AS volume_time,
    CASE WHEN volume_time IS NOT NULL THEN file_name[17:-5] END AS moment
FROM volume_files
