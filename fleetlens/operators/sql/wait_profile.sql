WITH w AS (
  SELECT DISTINCT ON (server_name, collection_time, wait_type) * FROM wait_stats
  WHERE waiting_tasks_count <> 0 AND wait_type NOT IN (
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
),
r AS (
  SELECT *, sum(wait_time_ms) OVER (PARTITION BY server_name, collection_time) AS total,
         row_number() OVER (PARTITION BY server_name, collection_time ORDER BY wait_time_ms DESC, wait_type) AS rank
  FROM w
)
SELECT server_name, collection_time, wait_type, wait_time_ms, waiting_tasks_count, signal_wait_time_ms,
       wait_time_ms - signal_wait_time_ms AS resource_wait_ms, wait_time_ms // waiting_tasks_count AS avg_wait_ms,
       CASE WHEN total <> 0 THEN CAST(round(100 * CAST(wait_time_ms AS DECIMAL(38,6)) / total, 2) AS DECIMAL(5,2)) END
         AS share_pct,
       CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 20
