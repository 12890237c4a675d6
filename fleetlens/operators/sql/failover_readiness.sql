SELECT group_name, server_name, database_name, role, send_queue_kb AS loss_kb,
       CASE WHEN redo_queue_kb > 0 AND redo_rate_kb_s > 0 THEN redo_queue_kb // redo_rate_kb_s END AS recovery_s,
       CASE WHEN role = 'PRIMARY' THEN 'PRIMARY' WHEN database_state <> 'ONLINE' THEN 'CRITICAL'
            WHEN sync_state = 'SYNCHRONIZED' AND availability_mode = 'SYNCHRONOUS_COMMIT' THEN 'OK'
            WHEN sync_state = 'SYNCHRONIZING' AND redo_rate_kb_s > 0 AND redo_queue_kb < 60 * redo_rate_kb_s THEN 'OK'
            WHEN redo_queue_kb > 1048576 THEN 'WARN' ELSE 'INFO' END AS status
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, replicas AS s FROM server_objects WHERE replicas IS NOT NULL))
