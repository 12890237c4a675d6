WITH s AS (
  SELECT server_name, session_id, login_time,
         arg_min(struct_pack(database_name, login_name, host_name, program_name), collection_time) AS f
  FROM sessions WHERE is_user GROUP BY 1, 2, 3
)
SELECT server_name, 'login' AS event_name, f.database_name AS database_name, f.login_name AS user_name,
       f.host_name AS host_name, f.program_name AS application, count(*) AS events,
       min(login_time) AS first_seen, max(login_time) AS last_seen,
       ((epoch_us(max(login_time)) // 1000000) - (epoch_us(min(login_time)) // 1000000)) / 3600.0 AS span_h
FROM s GROUP BY 1, 2, 3, 4, 5, 6
