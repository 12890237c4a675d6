SELECT 'backups' AS "table", backup_id AS id, server_name, started_at AS event_time
FROM backups WHERE started_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 90 DAY
UNION ALL
SELECT 'job_runs', run_id, server_name,
       make_timestamptz(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                        run_time // 10000, (run_time // 100) % 100, run_time % 100, 'UTC')
FROM job_runs
WHERE make_date(run_date // 10000, (run_date // 100) % 100, run_date % 100)
      >= CAST(TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY AS DATE)
