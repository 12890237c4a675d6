SELECT backup_id, server_name, database_name, type, started_at, finished_at,
       CAST(round(CAST(bytes / 1048576.0 AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS mb,
       CAST(round(CAST(compressed_bytes / 1048576.0 AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS compressed_mb,
       is_damaged, key_algorithm IS NOT NULL AS encrypted, device_path
FROM backups
WHERE started_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 2 MONTH
