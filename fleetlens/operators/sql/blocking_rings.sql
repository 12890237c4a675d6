WITH RECURSIVE r AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests),
s AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM sessions),
e AS (
  SELECT server_name, collection_time, session_id, blocking_session_id AS blocker
  FROM r WHERE blocking_session_id <> 0 AND blocking_session_id <> session_id
),
walk(server_name, collection_time, start, cur, depth) AS (
  SELECT server_name, collection_time, session_id, blocker, 1 FROM e
  UNION ALL
  SELECT w.server_name, w.collection_time, w.start, e.blocker, w.depth + 1
  FROM walk w JOIN e ON e.server_name = w.server_name AND e.collection_time = w.collection_time
                    AND e.session_id = w.cur
  WHERE w.cur <> w.start AND w.depth < 1000
),
ring AS (
  SELECT server_name, collection_time, start AS session_id, least(start, min(cur)) AS cycle_id
  FROM walk GROUP BY 1, 2, 3
  HAVING bool_or(cur = start)
),
who AS (
  SELECT ring.*, r.cpu_ms, r.command, r.wait_type, s.login_name
  FROM ring LEFT JOIN r USING (server_name, collection_time, session_id)
  LEFT JOIN s USING (server_name, collection_time, session_id)
),
v AS (
  SELECT server_name, collection_time, cycle_id, count(*) AS processes, list_sort(list(session_id)) AS members,
         arg_min(struct_pack(session_id, login_name, command, wait_type), (coalesce(cpu_ms, 0), session_id)) AS victim
  FROM who GROUP BY 1, 2, 3
)
SELECT server_name, collection_time, CAST(cycle_id AS INTEGER) AS cycle_id, CAST(processes AS INTEGER) AS processes,
       members, CAST(victim.session_id AS INTEGER) AS victim_session_id, victim.login_name AS victim_login,
       victim.command AS victim_command, victim.wait_type AS victim_wait_type
FROM v
