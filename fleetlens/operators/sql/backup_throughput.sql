WITH b AS (
  SELECT server_name, database_name, bytes / 1048576.0 AS mb,
         CAST(trunc((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) AS BIGINT) AS secs
  FROM backups
)
SELECT server_name, database_name, count(*) AS backups, max(mb) AS max_mb, max(secs) AS max_seconds,
       max(CASE WHEN secs > 0 THEN mb / secs END) AS max_mb_per_s
FROM b GROUP BY server_name, database_name
