WITH runs AS (
  SELECT r.*, make_timestamptz(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                               run_time // 10000, (run_time // 100) % 100, run_time % 100, 'UTC') AS started_at
  FROM job_runs r WHERE step_id = 0
),
last AS (
  SELECT * FROM (SELECT job_id, started_at, run_status,
                        row_number() OVER (PARTITION BY job_id ORDER BY started_at DESC, run_id DESC) AS rn
                 FROM runs) WHERE rn = 1
)
SELECT j.job_id, j.server_name, j.name, j.owner_sid, j.enabled, l.started_at AS last_start,
       CASE WHEN l.job_id IS NULL THEN 'NEVER_RUN' WHEN l.run_status = 0 THEN 'FAILED'
            WHEN l.run_status = 1 THEN 'SUCCEEDED' WHEN l.run_status = 2 THEN 'RETRY'
            WHEN l.run_status = 3 THEN 'CANCELLED' WHEN l.run_status = 4 THEN 'RUNNING' END AS last_outcome
FROM jobs j LEFT JOIN last l ON l.job_id = j.job_id
