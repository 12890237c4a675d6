SELECT trace_id, server_name, start_time, nullif(database_name, '') AS database_name, file_name, CASE event_class WHEN 92 THEN 'DATA' ELSE 'LOG' END AS file_type,
       pages / 128.0 AS mb_grown, duration_us / 1000.0 AS duration_ms, dayname(start_time) AS weekday, hour(start_time) AS hour
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, trace_events AS s FROM server_records WHERE trace_events IS NOT NULL)) WHERE event_class IN (92, 93)
