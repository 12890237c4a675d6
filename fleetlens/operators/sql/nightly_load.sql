WITH r AS (
  SELECT 'wait_stats' AS table_name, collection_time::DATE AS day, concat_ws('|', server_name, collection_time, wait_type) AS k,
         waiting_tasks_count < 0 OR wait_time_ms < 0 OR max_wait_time_ms < 0 OR signal_wait_time_ms < 0 OR signal_wait_time_ms > wait_time_ms AS bad FROM wait_stats
  UNION ALL SELECT 'error_log', collection_time::DATE, event_id::VARCHAR, collection_time < log_time FROM error_log
  UNION ALL SELECT 'backups', collection_time::DATE, backup_id::VARCHAR, finished_at < started_at OR last_lsn < first_lsn FROM backups
  UNION ALL SELECT 'db_files', collection_time::DATE, concat_ws('|', server_name, collection_time, database_id, file_id), size_pages < 0 OR ifnull(used_pages > size_pages, false) FROM db_files
  UNION ALL SELECT 'job_runs', collection_time::DATE, run_id::VARCHAR,
         try_strptime(lpad(run_date::VARCHAR, 8, '0') || lpad(run_time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') IS NULL FROM job_runs
),
k AS (SELECT table_name, k, min(day) AS day, bool_or(bad) AS bad FROM r GROUP BY table_name, k)
SELECT table_name, day, n AS rows_read, n - ifnull(rejected, 0) - ifnull(stored, 0) AS copies, ifnull(rejected, 0) AS rejected, ifnull(stored, 0) AS stored
FROM (SELECT table_name, day, count(*) AS n FROM r GROUP BY ALL)
LEFT JOIN (SELECT table_name, day, count(*) FILTER (WHERE bad) AS rejected, count(*) FILTER (WHERE NOT ifnull(bad, false)) AS stored FROM k GROUP BY ALL) USING (table_name, day)
