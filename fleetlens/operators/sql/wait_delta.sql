WITH w AS (
  SELECT DISTINCT ON (server_name, collection_time, wait_type) * FROM wait_stats
),
snaps AS (
  SELECT server_name, collection_time,
         row_number() OVER (PARTITION BY server_name ORDER BY collection_time DESC) AS pos
  FROM (SELECT DISTINCT server_name, collection_time FROM w)
),
pairs AS (
  SELECT p.server_name, p.t1, p.t2,
         CASE WHEN p.t1 IS NULL THEN 'NO_PAIR'
              WHEN (SELECT count(DISTINCT start_time) FROM w
                    WHERE w.server_name = p.server_name
                      AND w.collection_time IN (p.t1, p.t2)) > 1 THEN 'RESTART'
              ELSE 'OK' END AS status
  FROM (SELECT server_name, max(collection_time) AS t2,
               max(CASE WHEN pos = 2 THEN collection_time END) AS t1
        FROM snaps WHERE pos <= 2 GROUP BY server_name) p
),
kept AS (
  SELECT p.server_name, p.t1, p.t2, b.wait_type,
         b.wait_time_ms - a.wait_time_ms AS delta_ms,
         b.waiting_tasks_count - a.waiting_tasks_count AS delta_tasks,
         b.signal_wait_time_ms - a.signal_wait_time_ms AS delta_signal
  FROM pairs p
  JOIN w a ON a.server_name = p.server_name AND a.collection_time = p.t1
  JOIN w b ON b.server_name = p.server_name AND b.collection_time = p.t2 AND b.wait_type = a.wait_type
  WHERE p.status = 'OK' AND b.wait_time_ms > a.wait_time_ms
    AND a.wait_type NOT IN ('SLEEP_TASK', 'SLEEP_SYSTEMTASK', 'SLEEP_TEMPDBSTARTUP', 'SLEEP_DBSTARTUP', 'SLEEP_DCOMSTARTUP', 'SLEEP_MASTERDBREADY', 'SLEEP_MASTERMDREADY', 'SLEEP_MASTERUPGRADED', 'SLEEP_MSDBSTARTUP', 'SNI_HTTP_ACCEPT', 'DISPATCHER_QUEUE_SEMAPHORE', 'BROKER_TO_FLUSH', 'BROKER_TASK_STOP', 'BROKER_EVENTHANDLER', 'BROKER_RECEIVE_WAITFOR', 'CHECKPOINT_QUEUE', 'DBMIRROR_EVENTS_QUEUE', 'DBMIRROR_WORKER_QUEUE', 'SQLTRACE_INCREMENTAL_FLUSH_SLEEP', 'SQLTRACE_BUFFER_FLUSH', 'SQLTRACE_WAIT_ENTRIES', 'WAITFOR', 'LAZYWRITER_SLEEP', 'LOGMGR_QUEUE', 'ONDEMAND_TASK_QUEUE', 'REQUEST_FOR_DEADLOCK_SEARCH', 'RESOURCE_QUEUE', 'SERVER_IDLE_CHECK', 'SP_SERVER_DIAGNOSTICS_SLEEP', 'WAIT_XTP_OFFLINE_CKPT_NEW_LOG', 'XE_DISPATCHER_WAIT', 'XE_TIMER_EVENT', 'HADR_WORK_QUEUE', 'HADR_FILESTREAM_IOMGR_IOCOMPLETION', 'HADR_CLUSAPI_CALL', 'HADR_NOTIFICATION_DEQUEUE', 'FT_IFTS_SCHEDULER_IDLE_WAIT', 'FT_IFTSHC_MUTEX', 'REPL_WORK_QUEUE', 'CLR_AUTO_EVENT', 'CLR_MANUAL_EVENT', 'WAIT_XTP_COMPILE_WAIT')
),
ranked AS (
  SELECT *,
         CAST(round(100 * CAST(delta_ms AS DECIMAL(38,6))
              / CAST(sum(delta_ms) OVER (PARTITION BY server_name) AS DECIMAL(38,6)), 1) AS DECIMAL(5,1)) AS share_pct,
         row_number() OVER (PARTITION BY server_name ORDER BY delta_ms DESC, wait_type) AS rank
  FROM kept
)
SELECT server_name, t1, t2, 'OK' AS status, wait_type, CAST(delta_ms AS BIGINT) AS delta_ms,
       CAST(delta_tasks AS BIGINT) AS delta_tasks,
       CASE WHEN delta_tasks > 0 THEN CAST(round(CAST(delta_ms AS DECIMAL(38,6))
            / CAST(delta_tasks AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) END AS avg_wait_ms,
       CASE WHEN delta_ms <> 0 THEN CAST(round(100 * CAST(delta_signal AS DECIMAL(38,6))
            / CAST(delta_ms AS DECIMAL(38,6)), 1) AS DECIMAL(5,1)) END AS signal_pct,
       share_pct, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 25
UNION ALL
SELECT server_name, t1, t2, status, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM pairs WHERE status <> 'OK'
