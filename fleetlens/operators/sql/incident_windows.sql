WITH e AS (
  SELECT server_name, log_time AS t, 1 AS k FROM (SELECT DISTINCT ON (event_id) * FROM error_log) WHERE regexp_matches(text, 'severity: (1[7-9]|2[0-5])([^0-9]|$)', 'i')
  UNION ALL
  SELECT server_name, try_strptime(lpad(run_date::VARCHAR, 8, '0') || lpad(run_time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') AT TIME ZONE 'UTC', 2
  FROM job_runs WHERE step_id = 0 AND run_status = 0
  UNION ALL
  SELECT server_name, collection_time, 3 FROM (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests) WHERE blocking_session_id <> 0
),
g AS (SELECT *, ifnull(t - lag(t) OVER (PARTITION BY server_name ORDER BY t) > INTERVAL 30 MINUTES, true)::INTEGER AS gap FROM e WHERE t IS NOT NULL),
i AS (SELECT *, sum(gap) OVER (PARTITION BY server_name ORDER BY t) AS n FROM g)
SELECT server_name, min(t) AS started_at, max(t) AS ended_at, count(*) FILTER (WHERE k = 1) AS log_errors, count(*) FILTER (WHERE k = 2) AS failed_jobs,
       count(*) FILTER (WHERE k = 3) AS blocked_requests, count(DISTINCT k) AS sources
FROM i GROUP BY server_name, n
