SELECT entry_id, server_name, agent_kind, agent_name,
       ifnull((['Start', 'Succeed', 'In progress', 'Idle', 'Retry', 'Fail'])[run_status], 'Unknown') AS status, logged_at,
       date_sub('second', started_at, logged_at) AS duration_s, delivered_commands, delivery_rate, latency_ms, error_text
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, replication_runs AS s FROM server_records WHERE replication_runs IS NOT NULL)) WHERE logged_at >= TIMESTAMPTZ '2024-03-31 00:00:00+00'
