WITH props AS (SELECT DISTINCT ON (server_name, collection_time, database_id) * FROM db_props),
dbs AS (
  SELECT * FROM props p
  WHERE CAST(collection_time AS DATE) = (SELECT max(CAST(q.collection_time AS DATE)) FROM props q
                                         WHERE q.server_name = p.server_name)
    AND database_id > 4
),
b AS (
  SELECT server_name, database_name,
         max(finished_at) FILTER (WHERE type = 'D') AS last_full,
         max(finished_at) FILTER (WHERE type = 'I') AS last_diff,
         max(finished_at) FILTER (WHERE type = 'L') AS last_log
  FROM backups GROUP BY server_name, database_name
),
j AS (
  SELECT d.server_name, d.database_name, d.recovery_model, b.last_full, b.last_diff, b.last_log,
         date_diff('hour', b.last_full, TIMESTAMPTZ '2024-04-01 00:00:00+00') AS full_age_h,
         date_diff('hour', b.last_log, TIMESTAMPTZ '2024-04-01 00:00:00+00') AS log_age_h
  FROM dbs d LEFT JOIN b ON b.server_name = d.server_name AND b.database_name = d.database_name
)
SELECT server_name, database_name, recovery_model, last_full, last_diff, last_log,
       CAST(full_age_h AS BIGINT) AS full_age_h, CAST(log_age_h AS BIGINT) AS log_age_h,
       CASE WHEN last_full IS NULL THEN 'NO_FULL_BACKUP'
            WHEN full_age_h > 25 THEN 'STALE_FULL'
            WHEN recovery_model IN ('FULL', 'BULK_LOGGED') AND last_log IS NULL THEN 'FULL_RECOVERY_NO_LOG'
            WHEN recovery_model IN ('FULL', 'BULK_LOGGED') AND log_age_h > 4 THEN 'STALE_LOG'
            ELSE 'OK' END AS status
FROM j
