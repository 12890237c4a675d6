SELECT server_name, mount_point, label,
       CAST(round(CAST(total_bytes AS DECIMAL(38,10)) / 1073741824, 2) AS DECIMAL(18,2)) AS total_gb,
       CAST(round(CAST(available_bytes AS DECIMAL(38,10)) / 1073741824, 2) AS DECIMAL(18,2)) AS free_gb,
       CAST(round(100 * CAST(available_bytes AS DECIMAL(38,10)) / nullif(total_bytes, 0), 1) AS DECIMAL(5,1)) AS free_pct,
       CASE WHEN total_bytes = 0 THEN NULL WHEN 10 * available_bytes < total_bytes THEN 'CRITICAL'
            WHEN 5 * available_bytes < total_bytes THEN 'WARNING' ELSE 'OK' END AS status
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, volumes AS s FROM server_objects WHERE volumes IS NOT NULL))
