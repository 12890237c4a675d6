SELECT server_name, event_id, log_time, process, text, row_number() OVER (PARTITION BY server_name ORDER BY log_time DESC, event_id DESC) AS position
FROM (SELECT DISTINCT ON (event_id) * FROM error_log)
WHERE log_time BETWEEN TIMESTAMPTZ '2024-03-31 00:00:00+00' AND TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND NOT regexp_matches(text, 'This is an informational message|found 0 errors|without errors|Log was backed up|Database backed up|I/O was resumed on database|I/O is frozen on database|CHECKDB', 'i')
