WITH e(job_name) AS (VALUES ('Maint - Full Backup - User DBs'), ('Maint - Log Backup - User DBs'), ('Maint - Diff Backup'), ('Maint - Integrity Check'),
  ('Maint - Index Optimize'), ('Maint - Statistics Update'), ('Maint - History Cleanup'), ('Maint - Output File Cleanup')),
j AS (
  SELECT server_name, name, enabled, (SELECT arg_max(run_status, (run_date, run_time, run_id)) FROM job_runs r WHERE r.job_id = jobs.job_id AND step_id = 0) AS last_status
  FROM jobs
)
SELECT i.server_name, e.job_name, CASE WHEN count(j.name) = 0 THEN 'NOT_DEPLOYED' WHEN NOT bool_or(j.enabled) THEN 'DISABLED' ELSE 'FAILED' END AS status
FROM (SELECT DISTINCT server_name FROM instances) i CROSS JOIN e LEFT JOIN j ON j.server_name = i.server_name AND j.name = e.job_name
GROUP BY i.server_name, e.job_name
HAVING count(j.name) = 0 OR NOT bool_or(j.enabled) OR bool_or(j.enabled AND ifnull(j.last_status = 0, false))
