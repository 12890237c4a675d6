WITH p AS (SELECT DISTINCT ON (server_name, database_name, plan_id) * FROM qs_plans),
rt AS (SELECT DISTINCT ON (server_name, database_name, interval_start, plan_id) * FROM qs_runtime),
cpu AS (SELECT server_name, database_name, plan_id, avg(avg_cpu_us) AS plan_cpu_us FROM rt GROUP BY 1, 2, 3),
pp AS (
  SELECT p.*, c.plan_cpu_us FROM p
  LEFT JOIN cpu c ON c.server_name = p.server_name AND c.database_name = p.database_name AND c.plan_id = p.plan_id
),
f AS (
  SELECT f.*, (SELECT min(o.plan_cpu_us) FROM pp o
               WHERE o.server_name = f.server_name AND o.database_name = f.database_name
                 AND o.query_id = f.query_id AND o.plan_id <> f.plan_id) AS best_cpu_us
  FROM pp f WHERE f.is_forced
)
SELECT server_name, database_name, query_id, plan_id, force_failures, compiled_at, plan_cpu_us, best_cpu_us,
       CASE WHEN force_failures > 0 THEN 'CRITICAL'
            WHEN compiled_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 180 DAY THEN 'WARN'
            WHEN best_cpu_us < 0.8 * plan_cpu_us THEN 'WARN' ELSE 'OK' END AS status,
       CASE WHEN force_failures > 0 THEN 'force_failures'
            WHEN compiled_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 180 DAY THEN 'old_plan'
            WHEN best_cpu_us < 0.8 * plan_cpu_us THEN 'cheaper_plan' END AS reason
FROM f
