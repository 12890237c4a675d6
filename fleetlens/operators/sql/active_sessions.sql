WITH r AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests),
s AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM sessions)
SELECT s.server_name, s.collection_time, s.session_id, s.login_name, s.host_name, s.program_name, s.database_name,
       s.status, s.open_transactions, r.command,
       CAST(coalesce(r.wait_ms // 1000, 0) AS BIGINT) AS wait_s,
       CAST(coalesce(r.elapsed_ms // 1000, 0) AS BIGINT) AS elapsed_s
FROM s LEFT JOIN r ON r.server_name = s.server_name AND r.collection_time = s.collection_time
                  AND r.session_id = s.session_id
WHERE s.is_user
