WITH rt AS (
  SELECT DISTINCT ON (server_name, database_name, interval_start, plan_id) * FROM qs_runtime
  WHERE interval_start >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 7 DAY
),
p AS (SELECT DISTINCT ON (server_name, database_name, plan_id) * FROM qs_plans),
j AS (
  SELECT r.*, p.query_id, p.is_forced,
         r.interval_start >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 24 HOUR AND NOT p.is_forced AS recent,
         r.interval_start < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 24 HOUR AS base
  FROM rt r JOIN p ON p.server_name = r.server_name AND p.database_name = r.database_name AND p.plan_id = r.plan_id
),
a AS (
  SELECT server_name, database_name, query_id,
         sum(executions) FILTER (WHERE recent) AS re, avg(avg_cpu_us) FILTER (WHERE recent) AS rc,
         avg(avg_duration_us) FILTER (WHERE recent) AS rd,
         sum(executions) FILTER (WHERE base) AS be, avg(avg_cpu_us) FILTER (WHERE base) AS bc,
         avg(avg_duration_us) FILTER (WHERE base) AS bd, count(DISTINCT plan_id) AS plans
  FROM j GROUP BY 1, 2, 3
)
SELECT server_name, database_name, query_id, rc AS recent_cpu_us, bc AS base_cpu_us, rd AS recent_duration_us,
       bd AS base_duration_us,
       greatest(CASE WHEN bc <> 0 THEN rc / bc END, CASE WHEN bd <> 0 THEN rd / bd END) AS ratio, plans,
       CASE WHEN greatest(CASE WHEN bc <> 0 THEN rc / bc END, CASE WHEN bd <> 0 THEN rd / bd END) > 4 THEN 'CRITICAL'
            ELSE 'WARN' END AS severity
FROM a
WHERE re >= 5 AND be >= 5 AND (rc > bc * 2.0 OR rd > bd * 2.0)
