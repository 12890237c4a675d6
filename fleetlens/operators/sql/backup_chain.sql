WITH props AS (SELECT DISTINCT ON (server_name, collection_time, database_id) * FROM db_props),
dbs AS (
  SELECT * FROM props p
  WHERE CAST(collection_time AS DATE) = (SELECT max(CAST(q.collection_time AS DATE)) FROM props q
                                         WHERE q.server_name = p.server_name)
    AND database_id > 4
),
full_b AS (
  SELECT * FROM (
    SELECT server_name, database_name, backup_id, last_lsn, is_damaged,
           row_number() OVER (PARTITION BY server_name, database_name ORDER BY backup_id DESC) AS rn
    FROM backups WHERE type = 'D') WHERE rn = 1
),
chain AS (
  SELECT l.server_name, l.database_name, l.backup_id, l.first_lsn, l.last_lsn, l.finished_at, l.is_damaged,
         lag(l.last_lsn) OVER (PARTITION BY l.server_name, l.database_name ORDER BY l.first_lsn, l.backup_id) AS prev_last
  FROM backups l JOIN full_b f ON f.server_name = l.server_name AND f.database_name = l.database_name
  WHERE l.type = 'L' AND l.first_lsn >= f.last_lsn
),
c AS (
  SELECT server_name, database_name, count(*) AS chain_logs,
         count(*) FILTER (WHERE prev_last IS NOT NULL AND first_lsn > prev_last + 1) AS gaps,
         max(finished_at) AS last_log, bool_or(is_damaged) AS damaged_log
  FROM chain GROUP BY server_name, database_name
),
j AS (
  SELECT d.server_name, d.database_name, d.recovery_model, f.backup_id AS full_backup_id, f.is_damaged AS full_damaged,
         coalesce(c.chain_logs, 0) AS chain_logs, coalesce(c.gaps, 0) AS gaps, c.last_log,
         coalesce(c.damaged_log, false) AS damaged_log
  FROM dbs d
  LEFT JOIN full_b f ON f.server_name = d.server_name AND f.database_name = d.database_name
  LEFT JOIN c ON c.server_name = d.server_name AND c.database_name = d.database_name
)
SELECT server_name, database_name, full_backup_id, CAST(chain_logs AS BIGINT) AS chain_logs,
       CAST(gaps AS BIGINT) AS gaps, last_log,
       CASE WHEN full_backup_id IS NULL OR full_damaged OR gaps > 0 THEN 'CRITICAL'
            WHEN (recovery_model = 'FULL' AND chain_logs = 0)
              OR last_log < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 60 MINUTE
              OR damaged_log THEN 'WARN'
            ELSE 'OK' END AS status,
       CASE WHEN full_backup_id IS NULL THEN 'no full'
            WHEN full_damaged THEN 'damaged full'
            WHEN gaps > 0 THEN 'gap'
            WHEN recovery_model = 'FULL' AND chain_logs = 0 THEN 'no log'
            WHEN last_log < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 60 MINUTE THEN 'stale log'
            WHEN damaged_log THEN 'damaged log' END AS reason
FROM j
