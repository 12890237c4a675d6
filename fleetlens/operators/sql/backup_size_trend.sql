SELECT server_name, database_name, type, CAST(date_trunc('month', started_at) AS DATE) AS month,
       count(*) AS backups,
       CAST(round(CAST(avg(bytes / 1073741824.0) AS DECIMAL(38,10)), 3) AS DECIMAL(18,3)) AS avg_gb,
       CAST(round(CAST(min(bytes / 1073741824.0) AS DECIMAL(38,10)), 3) AS DECIMAL(18,3)) AS min_gb,
       CAST(round(CAST(max(bytes / 1073741824.0) AS DECIMAL(38,10)), 3) AS DECIMAL(18,3)) AS max_gb,
       CAST(round(CAST(avg(CASE WHEN compressed_bytes > 0 THEN bytes / compressed_bytes END) AS DECIMAL(38,10)), 2)
            AS DECIMAL(9,2)) AS compression_ratio
FROM backups
WHERE started_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 12 MONTH
GROUP BY 1, 2, 3, 4
