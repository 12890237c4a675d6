WITH rt AS (
  SELECT DISTINCT ON (server_name, database_name, interval_start, plan_id) * FROM qs_runtime
  WHERE interval_start >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 24 HOUR
),
p AS (SELECT DISTINCT ON (server_name, database_name, plan_id) * FROM qs_plans),
per_plan AS (
  SELECT r.server_name, r.database_name, r.plan_id, p.query_id, p.is_forced, p.last_run,
         sum(r.executions) AS executions, avg(r.avg_cpu_us) AS avg_cpu_us
  FROM rt r JOIN p ON p.server_name = r.server_name AND p.database_name = r.database_name AND p.plan_id = r.plan_id
  GROUP BY 1, 2, 3, 4, 5, 6
),
q AS (
  SELECT *, count(*) OVER w AS plans, min(avg_cpu_us) OVER w AS best,
         row_number() OVER (PARTITION BY server_name, database_name, query_id
                            ORDER BY last_run DESC NULLS LAST, plan_id DESC) AS pos
  FROM per_plan WINDOW w AS (PARTITION BY server_name, database_name, query_id)
),
c AS (
  SELECT *, CASE WHEN best = 0 THEN 1.0 ELSE avg_cpu_us / best END AS factor FROM q
  WHERE pos = 1 AND executions >= 5
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY server_name, database_name ORDER BY avg_cpu_us DESC, query_id) AS rank
  FROM c
)
SELECT server_name, database_name, query_id, plan_id, CAST(plans AS BIGINT) AS plans,
       CAST(executions AS BIGINT) AS executions, avg_cpu_us, factor,
       CASE WHEN factor > 2 AND plans > 1 THEN 'REGRESSED' WHEN is_forced THEN 'PLAN_FORCED'
            WHEN plans > 1 THEN 'MULTI_PLAN' ELSE 'OK' END AS status,
       CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 25
