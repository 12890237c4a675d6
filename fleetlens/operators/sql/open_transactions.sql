WITH s AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM sessions WHERE is_user),
r AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests)
SELECT server_name, collection_time, session_id, t.transaction_id, s.database_name, s.login_name, s.host_name, s.program_name,
       ifnull(r.status, 'idle') AS request_status, t.begin_time, epoch(date_trunc('second', collection_time))::BIGINT - epoch(date_trunc('second', t.begin_time))::BIGINT AS age_s,
       CASE t.type WHEN 1 THEN 'READ_WRITE' WHEN 2 THEN 'READ_ONLY' WHEN 3 THEN 'SYSTEM' WHEN 4 THEN 'DISTRIBUTED' ELSE 'UNKNOWN' END AS type, CASE t.state WHEN 0 THEN 'NOT_INITIALIZED' WHEN 1 THEN 'INITIALIZED' WHEN 2 THEN 'ACTIVE' WHEN 3 THEN 'ENDED' WHEN 4 THEN 'COMMIT_STARTED' WHEN 5 THEN 'PREPARED' WHEN 6 THEN 'COMMITTED' WHEN 7 THEN 'ROLLING_BACK' WHEN 8 THEN 'ROLLED_BACK' ELSE 'UNKNOWN' END AS state, t.log_bytes_used / 1048576.0 AS log_mb,
       row_number() OVER (PARTITION BY server_name, collection_time ORDER BY t.begin_time, t.transaction_id, session_id) AS rank
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, transactions AS s FROM server_records WHERE transactions IS NOT NULL)) t JOIN s USING (server_name, collection_time, session_id) LEFT JOIN r USING (server_name, collection_time, session_id)
