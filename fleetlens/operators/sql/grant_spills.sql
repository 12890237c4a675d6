WITH s AS (
  SELECT *, spills // nullif(executions, 0) AS per FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, query_stats AS s FROM server_objects WHERE query_stats IS NOT NULL))
  WHERE database_name NOT IN ('master', 'model', 'msdb', 'tempdb') AND spills > 0
)
SELECT server_name, statement_id, database_name, spills, per AS spills_per_execution,
       CAST(round(100 * CAST(used_grant_kb AS DECIMAL(38,10)) / nullif(grant_kb, 0), 1) AS DECIMAL(18,1)) AS efficiency_pct,
       CAST(round(CAST(ideal_grant_kb - grant_kb AS DECIMAL(38,10)) / nullif(1024 * executions, 0), 2) AS DECIMAL(18,2)) AS deficit_mb,
       CASE WHEN per > 1000 THEN 'CRITICAL' ELSE 'WARN' END AS severity,
       CASE WHEN per > 1000 THEN 'HEAVY' WHEN ideal_grant_kb > 2 * grant_kb THEN 'UNDER_HALF'
            WHEN ideal_grant_kb > 1.2 * grant_kb THEN 'UNDERSIZED' ELSE 'SPILLING' END AS grade,
       row_number() OVER (PARTITION BY server_name ORDER BY spills DESC, statement_id) AS rank
FROM s
