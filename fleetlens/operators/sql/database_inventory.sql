WITH props AS (SELECT DISTINCT ON (server_name, collection_time, database_id) * FROM db_props),
dbs AS (
  SELECT * FROM props p
  WHERE CAST(collection_time AS DATE) = (SELECT max(CAST(q.collection_time AS DATE)) FROM props q
                                         WHERE q.server_name = p.server_name)
),
sz AS (
  SELECT server_name, collection_time, database_id, sum(size_pages) * 8 / 1024.0 AS size_mb
  FROM (SELECT DISTINCT ON (server_name, collection_time, database_id, file_id) * FROM db_files)
  GROUP BY 1, 2, 3
),
b AS (
  SELECT server_name, database_name, max(finished_at) FILTER (WHERE type = 'D') AS last_full,
         max(finished_at) FILTER (WHERE type = 'L') AS last_log
  FROM backups GROUP BY 1, 2
),
j AS (
  SELECT d.*, sz.size_mb, b.last_full, b.last_log, i.collation AS server_collation
  FROM dbs d
  LEFT JOIN sz ON sz.server_name = d.server_name AND sz.collection_time = d.collection_time
              AND sz.database_id = d.database_id
  LEFT JOIN b ON b.server_name = d.server_name AND b.database_name = d.database_name
  LEFT JOIN instances i ON i.server_name = d.server_name
)
SELECT server_name, database_id, database_name, state, recovery_model, compatibility_level, size_mb,
       last_full, last_log,
       list_sort(list_filter([
         CASE WHEN state <> 'ONLINE' THEN 'OFFLINE' END,
         CASE WHEN auto_shrink THEN 'AUTO_SHRINK' END,
         CASE WHEN auto_close THEN 'AUTO_CLOSE' END,
         CASE WHEN last_full IS NULL THEN 'NO_FULL' END,
         CASE WHEN last_full < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 7 DAY THEN 'OLD_FULL' END,
         CASE WHEN recovery_model = 'FULL' AND last_log IS NULL THEN 'NO_LOG' END,
         CASE WHEN recovery_model = 'FULL' AND last_log < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 24 HOUR
              THEN 'OLD_LOG' END,
         CASE WHEN log_reuse_wait NOT IN ('NOTHING', 'CHECKPOINT', 'LOG_BACKUP') THEN 'LOG_WAIT' END,
         CASE WHEN "collation" IS NOT NULL AND "collation" IS DISTINCT FROM server_collation THEN 'COLLATION' END
       ], lambda x: x IS NOT NULL)) AS flags
FROM j
