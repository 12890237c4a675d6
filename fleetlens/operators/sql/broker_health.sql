WITH b AS (
  SELECT server_name, database_name, ifnull(bool_or(kind = 'DATABASE' AND state = 'ENABLED'), false) AS enabled,
         count(*) FILTER (WHERE kind = 'ENDPOINT') AS endpoints,
         count(*) FILTER (WHERE kind = 'ENDPOINT' AND state IN ('STARTED_OUTBOUND', 'STARTED_INBOUND', 'CONVERSING')) AS active,
         count(*) FILTER (WHERE kind = 'ENDPOINT' AND contains(state, 'ERROR')) AS in_error,
         count(*) FILTER (WHERE kind = 'ENDPOINT' AND starts_with(state, 'DISCONNECTED')) AS disconnected,
         count(*) FILTER (WHERE kind = 'MESSAGE') AS queued, count(*) FILTER (WHERE kind = 'MESSAGE' AND state <> '') AS delivery_errors,
         count(*) FILTER (WHERE kind = 'QUEUE' AND state = 'DISABLED') AS queues_off
  FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, broker_objects AS s FROM server_objects WHERE broker_objects IS NOT NULL)) GROUP BY server_name, database_name
)
SELECT *, CASE WHEN NOT enabled THEN 'INFO' WHEN disconnected > 10000 THEN 'CRITICAL'
               WHEN disconnected > 1000 OR in_error > 100 OR delivery_errors > 0 OR queued > 1000 THEN 'WARN' ELSE 'OK' END AS status
FROM b
