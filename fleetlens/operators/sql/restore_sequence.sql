WITH RECURSIVE b AS MATERIALIZED (SELECT * FROM backups WHERE finished_at <= TIMESTAMPTZ '2024-03-20 18:00:00+00'),
f AS (SELECT DISTINCT ON (server_name, database_name) * FROM b WHERE type = 'D' AND NOT is_damaged ORDER BY finished_at DESC, backup_id DESC),
d AS (
  SELECT DISTINCT ON (i.server_name, i.database_name) i.* FROM b i JOIN f USING (server_name, database_name)
  WHERE i.type = 'I' AND NOT i.is_damaged AND i.started_at > f.finished_at
    AND NOT EXISTS (SELECT 1 FROM b o WHERE o.type = 'D' AND o.server_name = f.server_name AND o.database_name = f.database_name
                    AND o.finished_at > f.finished_at AND o.finished_at < i.finished_at)
  ORDER BY i.finished_at DESC, i.backup_id DESC
),
s AS (
  SELECT f.server_name, f.database_name, CASE WHEN d.backup_id IS NULL THEN 1 ELSE 2 END AS step, ifnull(d.backup_id, f.backup_id) AS backup_id, ifnull(d.last_lsn, f.last_lsn) AS reached
  FROM f LEFT JOIN d USING (server_name, database_name)
  UNION ALL
  SELECT * FROM (
    SELECT DISTINCT ON (s.server_name, s.database_name) s.server_name, s.database_name, s.step + 1, l.backup_id, l.last_lsn
    FROM s JOIN b l ON l.server_name = s.server_name AND l.database_name = s.database_name AND l.type = 'L' AND NOT l.is_damaged
      AND l.first_lsn <= s.reached AND l.last_lsn > s.reached
    ORDER BY l.last_lsn DESC, l.backup_id)
),
a AS (
  SELECT server_name, database_name, step, backup_id FROM s
  UNION ALL SELECT f.server_name, f.database_name, 1, f.backup_id FROM f JOIN d USING (server_name, database_name)
)
SELECT a.server_name, a.database_name, a.step, a.backup_id, b.type, b.device_path, b.finished_at,
       last_value(b.finished_at) OVER (PARTITION BY a.server_name, a.database_name ORDER BY a.step ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS restorable_to
FROM a JOIN b USING (backup_id)
UNION ALL
SELECT DISTINCT server_name, database_name, 0, NULL::BIGINT, NULL, NULL, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ FROM backups
WHERE (server_name, database_name) NOT IN (SELECT (server_name, database_name) FROM f)
