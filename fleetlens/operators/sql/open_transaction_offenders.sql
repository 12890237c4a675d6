WITH s AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM sessions),
r AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests),
runs AS (
  SELECT *, sum(CASE WHEN coalesce(open_transactions, 0) <= 0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY server_name, session_id, login_time ORDER BY collection_time
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s WHERE is_user
),
o AS (
  SELECT *, min(collection_time) OVER (PARTITION BY server_name, session_id, login_time, run) AS open_since
  FROM runs WHERE open_transactions > 0
),
b AS (
  SELECT o.server_name, o.collection_time, o.session_id, o.database_name, o.login_name, o.host_name, o.program_name,
         coalesce(r.status, 'idle') AS request_status,
         CASE WHEN r.start_time IS NULL OR o.open_since <= r.start_time THEN o.open_since ELSE r.start_time END
           AS begin_time
  FROM o LEFT JOIN r USING (server_name, collection_time, session_id)
),
ot AS (
  SELECT server_name, collection_time, session_id, CAST(NULL AS BIGINT) AS transaction_id, database_name, login_name,
         host_name, program_name, request_status, begin_time,
         (epoch_us(collection_time) // 1000000) - (epoch_us(begin_time) // 1000000) AS age_s,
         'UNKNOWN' AS type, 'UNKNOWN' AS state, CAST(NULL AS DOUBLE) AS log_mb,
         row_number() OVER (PARTITION BY server_name, collection_time ORDER BY begin_time, session_id) AS rank
  FROM b
)
SELECT server_name, login_name, arg_max(age_s, (age_s, collection_time, session_id)) AS max_age_s,
       arg_max(session_id, (age_s, collection_time, session_id)) AS max_age_session_id,
       arg_max(collection_time, (age_s, collection_time, session_id)) AS max_age_seen_at,
       count(*) AS open_snapshots, count(DISTINCT session_id) AS sessions, max(collection_time) AS last_seen
FROM ot GROUP BY 1, 2
