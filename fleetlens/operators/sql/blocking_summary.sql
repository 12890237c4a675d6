WITH r AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests),
s AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM sessions),
w AS (
  SELECT server_name, collection_time, blocking_session_id AS blocker_session_id, count(*) AS waiters,
         max(wait_ms) // 1000 AS max_wait_s, sum(wait_ms) // 1000 AS total_wait_s
  FROM r WHERE blocking_session_id <> 0 AND blocking_session_id <> session_id
  GROUP BY 1, 2, 3
)
SELECT w.server_name, w.collection_time, w.blocker_session_id, s.login_name AS blocker_login,
       coalesce(b.status, 'idle') AS blocker_status,
       CASE WHEN b.session_id IS NULL THEN s.last_sql_handle ELSE b.sql_handle END AS sql_handle,
       w.waiters, CAST(w.max_wait_s AS BIGINT) AS max_wait_s, CAST(w.total_wait_s AS BIGINT) AS total_wait_s
FROM w
LEFT JOIN r b ON b.server_name = w.server_name AND b.collection_time = w.collection_time
             AND b.session_id = w.blocker_session_id
LEFT JOIN s ON s.server_name = w.server_name AND s.collection_time = w.collection_time
           AND s.session_id = w.blocker_session_id
