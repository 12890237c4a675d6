WITH long AS (
  SELECT server_name, 'max_server_memory_mb' AS setting, coalesce(CAST(max_server_memory_mb AS VARCHAR), 'null') AS value FROM instances
  UNION ALL SELECT server_name, 'max_dop', coalesce(CAST(max_dop AS VARCHAR), 'null') FROM instances
  UNION ALL SELECT server_name, 'cost_threshold', coalesce(CAST(cost_threshold AS VARCHAR), 'null') FROM instances
  UNION ALL SELECT server_name, 'force_encryption', coalesce(CAST(force_encryption AS VARCHAR), 'null') FROM instances
  UNION ALL SELECT server_name, 'instant_file_init', coalesce(CAST(instant_file_init AS VARCHAR), 'null') FROM instances
  UNION ALL SELECT server_name, 'memory_model', coalesce(memory_model, 'null') FROM instances
  UNION ALL SELECT server_name, 'collation', coalesce("collation", 'null') FROM instances
),
votes AS (SELECT setting, value, count(*) AS votes FROM long GROUP BY 1, 2),
modes AS (
  SELECT setting, value AS mode, votes, servers FROM (
    SELECT *, row_number() OVER (PARTITION BY setting ORDER BY votes DESC, value) AS rn,
           sum(votes) OVER (PARTITION BY setting) AS servers
    FROM votes) WHERE rn = 1
)
SELECT l.setting, l.server_name, l.value, m.mode, m.votes, CAST(m.servers AS BIGINT) AS servers
FROM long l JOIN modes m ON m.setting = l.setting
WHERE l.value <> m.mode
