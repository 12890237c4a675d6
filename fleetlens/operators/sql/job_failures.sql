WITH runs AS (
  SELECT r.*, make_timestamptz(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                               run_time // 10000, (run_time // 100) % 100, run_time % 100, 'UTC') AS started_at,
         (run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS duration_s
  FROM job_runs r
)
SELECT r.run_id, r.server_name, r.job_id, j.name, r.step_id, r.step_name, r.started_at,
       CAST(r.duration_s AS BIGINT) AS duration_s, r.message
FROM runs r LEFT JOIN (SELECT DISTINCT ON (job_id) job_id, name FROM jobs) j ON j.job_id = r.job_id
WHERE r.run_status = 0 AND r.started_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 7 DAY
