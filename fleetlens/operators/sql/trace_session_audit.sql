SELECT server_name, session_name, started_at IS NOT NULL AS running, date_sub('hour', started_at, TIMESTAMPTZ '2024-04-01 00:00:00+00') AS running_h,
       list_sort(list_distinct(ifnull(targets, []))) AS targets, dropped_events,
       session_name IN ('system_health', 'AlwaysOn_health', 'telemetry_xevents', 'hkenginexesession', 'sp_server_diagnostics_session') AS built_in,
       list_has_any(ifnull(targets, []), ['asynchronous_file_target', 'ring_buffer']) AS overhead
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, trace_sessions AS s FROM server_objects WHERE trace_sessions IS NOT NULL))
