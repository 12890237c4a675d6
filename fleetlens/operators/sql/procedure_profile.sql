WITH pl AS (SELECT DISTINCT ON (server_name, database_name, plan_id) * FROM qs_plans),
rt AS (SELECT DISTINCT ON (server_name, database_name, interval_start, plan_id) * FROM qs_runtime),
per_plan AS (
  SELECT server_name, database_name, plan_id, sum(executions) AS executions,
         CAST(trunc(sum(executions * avg_duration_us)) AS BIGINT) AS elapsed_us,
         CAST(trunc(sum(executions * avg_cpu_us)) AS BIGINT) AS cpu_us,
         CAST(trunc(sum(executions * avg_reads)) AS BIGINT) AS logical_reads
  FROM rt GROUP BY 1, 2, 3
),
calls AS (
  SELECT server_name, database_name, plan_id,
         regexp_extract(query_text, '^\s*(?i:EXEC(?:UTE)?)\s+([^\s@;(]+)', 1) AS name
  FROM pl WHERE NOT is_internal
),
procs AS (
  SELECT p.server_name, p.database_name, c.name, sum(p.executions) AS executions, sum(p.elapsed_us) AS elapsed_us,
         sum(p.cpu_us) AS cpu_us, sum(p.logical_reads) AS logical_reads
  FROM per_plan p JOIN calls c USING (server_name, database_name, plan_id)
  WHERE c.name <> ''
  GROUP BY 1, 2, 3
),
times AS (SELECT server_name, max(collection_time) AS collection_time FROM rt GROUP BY 1),
ranked AS (
  SELECT p.*, t.collection_time, CAST(NULL AS BIGINT) AS logical_writes,
         p.elapsed_us // p.executions AS avg_elapsed_us, p.cpu_us // p.executions AS avg_cpu_us,
         p.logical_reads // p.executions AS avg_logical_reads, CAST(NULL AS BIGINT) AS avg_logical_writes,
         row_number() OVER (PARTITION BY p.server_name, t.collection_time ORDER BY p.elapsed_us DESC, p.name) AS rank
  FROM procs p JOIN times t USING (server_name)
  WHERE p.executions > 0
)
SELECT server_name, database_name, name, executions, elapsed_us, cpu_us, logical_reads, collection_time,
       logical_writes, avg_elapsed_us, avg_cpu_us, avg_logical_reads, avg_logical_writes, rank
FROM ranked WHERE rank <= 50
