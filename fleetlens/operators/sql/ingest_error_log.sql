SELECT event_id, arg_min(server_name, collection_time) AS server_name, arg_min(log_time, collection_time) AS log_time,
       arg_min(process, collection_time) AS process, arg_min(text, collection_time) AS text,
       min(collection_time) AS first_collected
FROM error_log GROUP BY event_id
