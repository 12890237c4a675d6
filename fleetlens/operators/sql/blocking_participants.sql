WITH r AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests),
s AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM sessions),
ids AS (
  SELECT server_name, collection_time, session_id FROM r WHERE blocking_session_id <> 0
  UNION
  SELECT server_name, collection_time, blocking_session_id FROM r WHERE blocking_session_id <> 0
)
SELECT i.server_name, i.collection_time, i.session_id, s.login_name,
       CAST(coalesce(me.blocking_session_id, 0) AS INTEGER) AS blocked_by, me.wait_ms,
       CASE WHEN coalesce(me.blocking_session_id, 0) <> 0 THEN coalesce(bl.blocking_session_id, 0) = 0 END
         AS blocker_is_head
FROM ids i
LEFT JOIN r me ON me.server_name = i.server_name AND me.collection_time = i.collection_time
              AND me.session_id = i.session_id
LEFT JOIN r bl ON bl.server_name = i.server_name AND bl.collection_time = i.collection_time
              AND bl.session_id = me.blocking_session_id
LEFT JOIN s ON s.server_name = i.server_name AND s.collection_time = i.collection_time
           AND s.session_id = i.session_id
