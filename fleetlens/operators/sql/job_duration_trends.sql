WITH runs AS (
  SELECT r.*, make_timestamptz(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                               run_time // 10000, (run_time // 100) % 100, run_time % 100, 'UTC') AS started_at,
         (run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS secs
  FROM job_runs r
),
ok AS (
  SELECT * FROM runs WHERE step_id = 0 AND run_status = 1
    AND started_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY
),
agg AS (
  SELECT server_name, job_id, count(*) AS runs, avg(secs) AS mean_s,
         arg_max(started_at, (started_at, run_id)) AS last_start, arg_max(secs, (started_at, run_id)) AS last_s
  FROM ok GROUP BY server_name, job_id HAVING count(*) >= 2
)
SELECT a.server_name, a.job_id, j.name, a.runs, a.last_start, CAST(a.last_s AS BIGINT) AS last_s,
       CAST(round(CAST(a.mean_s AS DECIMAL(38,10)), 1) AS DECIMAL(18,1)) AS avg_s,
       CASE WHEN a.last_s > 2 * a.mean_s AND a.last_s - a.mean_s > 30 THEN 'SPIKE'
            WHEN a.last_s > 1.25 * a.mean_s AND a.last_s - a.mean_s > 10 THEN 'GROWING'
            ELSE 'OK' END AS status
FROM agg a LEFT JOIN (SELECT DISTINCT ON (job_id) job_id, name FROM jobs) j ON j.job_id = a.job_id
