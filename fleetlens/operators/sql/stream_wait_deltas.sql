WITH w AS (SELECT DISTINCT ON (server_name, collection_time, wait_type) * FROM wait_stats),
snaps AS (
  SELECT server_name, collection_time, min(start_time) AS s_min, max(start_time) AS s_max
  FROM w GROUP BY 1, 2
),
pairs AS (
  SELECT * FROM (
    SELECT server_name, collection_time AS t2, s_min, s_max,
           lag(collection_time) OVER (PARTITION BY server_name ORDER BY collection_time) AS t1,
           lag(s_min) OVER (PARTITION BY server_name ORDER BY collection_time) AS p_min,
           lag(s_max) OVER (PARTITION BY server_name ORDER BY collection_time) AS p_max
    FROM snaps)
  WHERE t1 IS NOT NULL AND least(s_min, p_min) = greatest(s_max, p_max)
)
SELECT p.server_name, p.t1, p.t2, b.wait_type, b.wait_time_ms - a.wait_time_ms AS delta_ms,
       b.waiting_tasks_count - a.waiting_tasks_count AS delta_tasks,
       b.signal_wait_time_ms - a.signal_wait_time_ms AS delta_signal_ms
FROM pairs p
JOIN w a ON a.server_name = p.server_name AND a.collection_time = p.t1
JOIN w b ON b.server_name = p.server_name AND b.collection_time = p.t2 AND b.wait_type = a.wait_type
WHERE b.wait_time_ms > a.wait_time_ms AND a.wait_type NOT IN (
    'SLEEP_TASK', 'SLEEP_SYSTEMTASK', 'SLEEP_TEMPDBSTARTUP', 'SLEEP_DBSTARTUP', 'SLEEP_DCOMSTARTUP',
    'SLEEP_MASTERDBREADY', 'SLEEP_MASTERMDREADY', 'SLEEP_MASTERUPGRADED', 'SLEEP_MSDBSTARTUP', 'SNI_HTTP_ACCEPT',
    'DISPATCHER_QUEUE_SEMAPHORE', 'BROKER_TO_FLUSH', 'BROKER_TASK_STOP', 'BROKER_EVENTHANDLER',
    'BROKER_RECEIVE_WAITFOR', 'CHECKPOINT_QUEUE', 'DBMIRROR_EVENTS_QUEUE', 'DBMIRROR_WORKER_QUEUE',
    'SQLTRACE_INCREMENTAL_FLUSH_SLEEP', 'SQLTRACE_BUFFER_FLUSH', 'SQLTRACE_WAIT_ENTRIES', 'WAITFOR',
    'LAZYWRITER_SLEEP', 'LOGMGR_QUEUE', 'ONDEMAND_TASK_QUEUE', 'REQUEST_FOR_DEADLOCK_SEARCH', 'RESOURCE_QUEUE',
    'SERVER_IDLE_CHECK', 'SP_SERVER_DIAGNOSTICS_SLEEP', 'WAIT_XTP_OFFLINE_CKPT_NEW_LOG', 'XE_DISPATCHER_WAIT',
    'XE_TIMER_EVENT', 'HADR_WORK_QUEUE', 'HADR_FILESTREAM_IOMGR_IOCOMPLETION', 'HADR_CLUSAPI_CALL',
    'HADR_NOTIFICATION_DEQUEUE', 'FT_IFTS_SCHEDULER_IDLE_WAIT', 'FT_IFTSHC_MUTEX', 'REPL_WORK_QUEUE',
    'CLR_AUTO_EVENT', 'CLR_MANUAL_EVENT', 'WAIT_XTP_COMPILE_WAIT')
