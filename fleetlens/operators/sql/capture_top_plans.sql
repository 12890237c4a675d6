WITH rt AS (
  SELECT DISTINCT ON (server_name, database_name, interval_start, plan_id) * FROM qs_runtime
  WHERE interval_end <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
),
last AS (SELECT server_name, database_name, max(interval_end) AS interval_end FROM rt GROUP BY 1, 2),
p AS (SELECT DISTINCT ON (server_name, database_name, plan_id) * FROM qs_plans),
j AS (
  SELECT r.server_name, r.database_name, r.interval_start, r.plan_id, p.query_id,
         substr(trim(regexp_replace(p.query_text, '\s+', ' ', 'g')), 1, 500) AS query_text,
         r.executions, r.avg_cpu_us, r.avg_duration_us,
         row_number() OVER (PARTITION BY r.server_name, r.database_name ORDER BY r.avg_cpu_us DESC, r.plan_id) AS rank
  FROM rt r
  JOIN last l ON l.server_name = r.server_name AND l.database_name = r.database_name AND l.interval_end = r.interval_end
  JOIN p ON p.server_name = r.server_name AND p.database_name = r.database_name AND p.plan_id = r.plan_id
  WHERE NOT p.is_internal
)
SELECT server_name, database_name, interval_start, plan_id, query_id, query_text, executions, avg_cpu_us,
       avg_duration_us, CAST(rank AS INTEGER) AS rank
FROM j WHERE rank <= 50
