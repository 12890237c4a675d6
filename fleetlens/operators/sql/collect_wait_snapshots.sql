SELECT server_name, collection_time, wait_type, start_time, waiting_tasks_count, wait_time_ms,
       signal_wait_time_ms, max_wait_time_ms, wait_time_ms - signal_wait_time_ms AS resource_wait_ms
FROM (SELECT DISTINCT ON (server_name, collection_time, wait_type) * FROM wait_stats)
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
