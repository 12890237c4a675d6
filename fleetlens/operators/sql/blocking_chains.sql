WITH RECURSIVE r AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests),
edges AS (
  SELECT server_name, collection_time, session_id AS waiter, blocking_session_id AS blocker, wait_ms
  FROM r WHERE blocking_session_id <> 0 AND blocking_session_id <> session_id
),
direct AS (
  SELECT server_name, collection_time, blocker AS session_id, count(*) AS direct_waiters
  FROM edges GROUP BY 1, 2, 3
),
roots AS (
  SELECT d.server_name, d.collection_time, d.session_id FROM direct d
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.server_name = d.server_name AND r.collection_time = d.collection_time
                      AND r.session_id = d.session_id AND r.blocking_session_id <> 0)
),
walk AS (
  SELECT server_name, collection_time, session_id AS chain_id, session_id, 0 AS level FROM roots
  UNION ALL
  SELECT w.server_name, w.collection_time, w.chain_id, e.waiter, w.level + 1
  FROM walk w JOIN edges e ON e.server_name = w.server_name AND e.collection_time = w.collection_time
                          AND e.blocker = w.session_id
  WHERE w.level < 11
),
cut AS (
  SELECT DISTINCT server_name, collection_time, chain_id FROM walk WHERE level = 11
)
SELECT w.server_name, w.collection_time, CAST(w.chain_id AS INTEGER) AS chain_id,
       CAST(w.session_id AS INTEGER) AS session_id, CAST(w.level AS INTEGER) AS level,
       CASE WHEN w.level = 0 THEN 'ROOT' WHEN coalesce(d.direct_waiters, 0) > 0 THEN 'BLOCKER' ELSE 'WAITER' END
         AS role,
       CAST(coalesce(d.direct_waiters, 0) AS BIGINT) AS direct_waiters, rq.wait_ms,
       w.level = 0 AND c.chain_id IS NOT NULL AS truncated
FROM walk w
LEFT JOIN direct d ON d.server_name = w.server_name AND d.collection_time = w.collection_time
                  AND d.session_id = w.session_id
LEFT JOIN r rq ON rq.server_name = w.server_name AND rq.collection_time = w.collection_time
              AND rq.session_id = w.session_id
LEFT JOIN cut c ON c.server_name = w.server_name AND c.collection_time = w.collection_time
               AND c.chain_id = w.chain_id
WHERE w.level <= 10
