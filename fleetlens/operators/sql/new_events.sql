WITH stored AS (
  SELECT server_name, max(log_time) AS m FROM error_log
  WHERE collection_time <= TIMESTAMPTZ '2024-03-20 00:00:00+00' GROUP BY server_name
),
inc AS (
  SELECT DISTINCT ON (event_id) * FROM error_log WHERE collection_time > TIMESTAMPTZ '2024-03-20 00:00:00+00'
)
SELECT i.event_id, i.server_name, i.log_time, i.process, i.text,
       coalesce(s.m, TIMESTAMPTZ '2024-03-20 00:00:00+00' - INTERVAL 24 HOUR) AS mark
FROM inc i LEFT JOIN stored s ON s.server_name = i.server_name
WHERE i.log_time > coalesce(s.m, TIMESTAMPTZ '2024-03-20 00:00:00+00' - INTERVAL 24 HOUR)
