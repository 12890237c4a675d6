WITH t AS (SELECT server_name, list_sort(list(DISTINCT collection_time))[-2:] AS ts FROM file_io GROUP BY ALL),
s AS (
  SELECT t.server_name, ts[-2] AS t1, ts[-1] AS t2,
         CASE WHEN len(ts) < 2 THEN 'NO_PAIR'
              WHEN min(start_time) FILTER (WHERE collection_time = ts[-2]) <> min(start_time) FILTER (WHERE collection_time = ts[-1]) THEN 'RESTART'
              ELSE 'OK' END AS status
  FROM t JOIN file_io USING (server_name) GROUP BY t.server_name, ts
),
d AS (
  SELECT s.server_name, t1, t2, status, b.database_id, b.file_id, b.database_name, b.reads - a.reads AS reads, b.writes - a.writes AS writes,
         b.bytes_read - a.bytes_read AS bytes_read, b.bytes_written - a.bytes_written AS bytes_written,
         b.stall_read_ms - a.stall_read_ms AS sr, b.stall_write_ms - a.stall_write_ms AS sw
  FROM s JOIN file_io a ON a.server_name = s.server_name AND a.collection_time = t1
  JOIN file_io b ON b.server_name = s.server_name AND b.collection_time = t2 AND b.database_id = a.database_id AND b.file_id = a.file_id
  WHERE status = 'OK' AND b.reads + b.writes > a.reads + a.writes
)
SELECT server_name, t1, t2, status, database_id, file_id, database_name, reads, writes, bytes_read, bytes_written,
       CASE WHEN reads > 0 THEN CAST((200 * sr + reads) // (2 * reads) * 0.01 AS DECIMAL(18,2)) END AS read_latency_ms,
       CASE WHEN writes > 0 THEN CAST((200 * sw + writes) // (2 * writes) * 0.01 AS DECIMAL(18,2)) END AS write_latency_ms,
       sr + sw AS stall_ms, row_number() OVER (PARTITION BY server_name ORDER BY sr + sw DESC, database_id, file_id) AS rank
FROM d
UNION ALL SELECT server_name, t1, t2, status, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM s WHERE status <> 'OK'
