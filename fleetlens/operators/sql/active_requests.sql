WITH r AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests),
s AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM sessions),
j AS (
  SELECT r.server_name, r.collection_time, r.session_id, s.login_name, s.host_name, r.database_name, r.status,
         r.command, r.wait_type, r.wait_ms, r.elapsed_ms, r.blocking_session_id,
         EXISTS (SELECT 1 FROM r r2 WHERE r2.server_name = r.server_name AND r2.collection_time = r.collection_time
                   AND r2.blocking_session_id = r.session_id) AS is_blocker,
         r.blocking_session_id <> 0 AS is_blocked
  FROM r JOIN s ON s.server_name = r.server_name AND s.collection_time = r.collection_time
               AND s.session_id = r.session_id
  WHERE s.is_user
)
SELECT *, CAST(row_number() OVER (PARTITION BY server_name, collection_time
                                  ORDER BY CASE WHEN is_blocker THEN 0 WHEN is_blocked THEN 1 ELSE 2 END,
                                           elapsed_ms DESC, session_id) AS INTEGER) AS rank
FROM j
