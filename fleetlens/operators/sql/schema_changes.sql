SELECT trace_id, server_name, start_time, CASE event_class WHEN 46 THEN 'CREATE' WHEN 47 THEN 'DROP' ELSE 'ALTER' END AS change,
       nullif(database_name, '') AS database_name, object_name, login_name, text
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, trace_events AS s FROM server_records WHERE trace_events IS NOT NULL)) WHERE event_class IN (46, 47, 164)
