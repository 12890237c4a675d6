WITH r AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests),
s AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM sessions)
SELECT s.server_name, s.collection_time, s.database_name, count(*) AS total,
       count(*) FILTER (WHERE r.status IN ('running', 'runnable', 'suspended')) AS running,
       count(*) FILTER (WHERE s.open_transactions > 0) AS in_transaction,
       count(*) FILTER (WHERE r.blocking_session_id <> 0) AS blocked,
       count(DISTINCT s.login_name) AS logins, min(s.login_time) AS oldest_login
FROM s LEFT JOIN r ON r.server_name = s.server_name AND r.collection_time = s.collection_time
                  AND r.session_id = s.session_id
WHERE s.is_user
GROUP BY 1, 2, 3
