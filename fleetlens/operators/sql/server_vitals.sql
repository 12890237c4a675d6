WITH props AS (SELECT DISTINCT ON (server_name, collection_time, database_id) * FROM db_props),
dbs AS (
  SELECT * FROM props p
  WHERE CAST(collection_time AS DATE) = (SELECT max(CAST(q.collection_time AS DATE)) FROM props q
                                         WHERE q.server_name = p.server_name)
    AND database_id > 4
),
f AS (SELECT server_name, database_name, max(finished_at) AS last_full FROM backups WHERE type = 'D' GROUP BY 1, 2),
a AS (
  SELECT d.server_name,
         max(date_diff('hour', f.last_full, TIMESTAMPTZ '2024-04-01 00:00:00+00')) AS backup_age_h,
         bool_or(f.last_full IS NULL) AS no_full,
         max(date_diff('day', d.last_check, TIMESTAMPTZ '2024-04-01 00:00:00+00')) AS check_age_d,
         bool_or(d.last_check IS NULL) AS no_check
  FROM dbs d LEFT JOIN f ON f.server_name = d.server_name AND f.database_name = d.database_name
  GROUP BY d.server_name
),
r AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests),
b AS (
  SELECT server_name, bool_or(blocking_session_id <> 0) AS blocked FROM r
  WHERE collection_time = (SELECT max(collection_time) FROM r r2 WHERE r2.server_name = r.server_name)
  GROUP BY server_name
)
SELECT a.server_name, CAST(a.backup_age_h AS BIGINT) AS backup_age_h,
       CASE WHEN a.no_full OR a.backup_age_h > 24 THEN 'CRITICAL' WHEN a.backup_age_h > 12 THEN 'WARNING'
            ELSE 'OK' END AS backup_grade,
       CAST(a.check_age_d AS BIGINT) AS check_age_d,
       CASE WHEN a.no_check OR a.check_age_d > 14 THEN 'CRITICAL' WHEN a.check_age_d > 7 THEN 'WARNING'
            ELSE 'OK' END AS check_grade,
       coalesce(b.blocked, false) AS blocked,
       CASE WHEN coalesce(b.blocked, false) THEN 'CRITICAL' ELSE 'OK' END AS blocking_grade
FROM a LEFT JOIN b ON b.server_name = a.server_name
