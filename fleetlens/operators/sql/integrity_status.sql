WITH props AS (SELECT DISTINCT ON (server_name, collection_time, database_id) * FROM db_props),
dbs AS (
  SELECT * FROM props p
  WHERE CAST(collection_time AS DATE) = (SELECT max(CAST(q.collection_time AS DATE)) FROM props q
                                         WHERE q.server_name = p.server_name)
),
b AS (
  SELECT server_name, database_name,
         max(finished_at) FILTER (WHERE type = 'D') AS last_full,
         max(finished_at) FILTER (WHERE type = 'L') AS last_log
  FROM backups GROUP BY 1, 2
)
SELECT d.server_name, d.database_name, d.last_check,
       CAST(date_diff('day', d.last_check, TIMESTAMPTZ '2024-04-01 00:00:00+00') AS BIGINT) AS days_since,
       CASE WHEN d.last_check IS NULL THEN 'NEVER_RUN'
            WHEN date_diff('day', d.last_check, TIMESTAMPTZ '2024-04-01 00:00:00+00') > 7 THEN 'STALE'
            ELSE 'OK' END AS status,
       b.last_full, b.last_log
FROM dbs d LEFT JOIN b ON b.server_name = d.server_name AND b.database_name = d.database_name
