WITH x AS (
  SELECT s.*, user_alloc_pages + internal_alloc_pages AS a, user_dealloc_pages + internal_dealloc_pages AS f FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, temp_space AS s FROM server_records WHERE temp_space IS NOT NULL)) s
  WHERE session_id > 50 AND user_alloc_pages + internal_alloc_pages > 0
),
se AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM sessions),
re AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests)
SELECT server_name, collection_time, session_id, se.login_name, re.database_name AS active_database, re.wait_type,
       CAST(round(CAST(user_alloc_pages AS DECIMAL(38,10)) / 128, 2) AS DECIMAL(18,2)) AS user_mb,
       CAST(round(CAST(internal_alloc_pages AS DECIMAL(38,10)) / 128, 2) AS DECIMAL(18,2)) AS internal_mb,
       CAST(round(CAST(a AS DECIMAL(38,10)) / 128, 2) AS DECIMAL(18,2)) AS total_mb,
       CAST(round(CAST(a-f AS DECIMAL(38,10)) / 128, 2) AS DECIMAL(18,2)) AS net_mb,
       row_number() OVER (PARTITION BY server_name, collection_time ORDER BY a DESC, session_id) AS rank
FROM x JOIN se USING (server_name, collection_time, session_id) LEFT JOIN re USING (server_name, collection_time, session_id)
