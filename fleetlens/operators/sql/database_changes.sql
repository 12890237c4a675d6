WITH p AS (
  SELECT DISTINCT ON (server_name, collection_time, database_id) *, CAST(collection_time AS DATE) AS day FROM db_props
),
d AS (SELECT server_name, day, max(collection_time) AS snapshot_time FROM p GROUP BY 1, 2),
w AS (
  SELECT *, lag(day) OVER (PARTITION BY server_name ORDER BY day) AS prev_day,
         lag(snapshot_time) OVER (PARTITION BY server_name ORDER BY day) AS prev_time
  FROM d
),
pairs AS (SELECT * FROM w WHERE prev_day IS NOT NULL),
cur AS (SELECT p.*, x.prev_time, x.snapshot_time FROM p JOIN pairs x USING (server_name, day)),
prv AS (
  SELECT p.*, x.day AS next_day, x.snapshot_time
  FROM p JOIN pairs x ON x.server_name = p.server_name AND x.prev_day = p.day
),
creates AS (
  SELECT c.server_name, CASE WHEN c.created_at > c.prev_time THEN c.created_at ELSE c.collection_time END AS start_time,
         'CREATE' AS change, c.database_name, c.owner_sid AS login_name, CAST(NULL AS VARCHAR) AS text
  FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM prv o WHERE o.server_name = c.server_name AND o.next_day = c.day
                    AND o.database_id = c.database_id AND o.database_name = c.database_name)
),
drops AS (
  SELECT o.server_name, o.snapshot_time AS start_time, 'DROP' AS change, o.database_name,
         CAST(NULL AS VARCHAR) AS login_name, CAST(NULL AS VARCHAR) AS text
  FROM prv o
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.server_name = o.server_name AND c.day = o.next_day
                    AND c.database_id = o.database_id AND c.database_name = o.database_name)
),
alters AS (
  SELECT c.server_name, c.collection_time AS start_time, 'ALTER' AS change, c.database_name,
         CAST(NULL AS VARCHAR) AS login_name,
         unnest([
    CASE WHEN CAST(c.state AS VARCHAR) IS DISTINCT FROM CAST(o.state AS VARCHAR)
         THEN 'state: ' || coalesce(CAST(o.state AS VARCHAR), 'null') || ' -> ' || coalesce(CAST(c.state AS VARCHAR), 'null') END,
    CASE WHEN CAST(c.recovery_model AS VARCHAR) IS DISTINCT FROM CAST(o.recovery_model AS VARCHAR)
         THEN 'recovery_model: ' || coalesce(CAST(o.recovery_model AS VARCHAR), 'null') || ' -> ' || coalesce(CAST(c.recovery_model AS VARCHAR), 'null') END,
    CASE WHEN CAST(c.compatibility_level AS VARCHAR) IS DISTINCT FROM CAST(o.compatibility_level AS VARCHAR)
         THEN 'compatibility_level: ' || coalesce(CAST(o.compatibility_level AS VARCHAR), 'null') || ' -> ' || coalesce(CAST(c.compatibility_level AS VARCHAR), 'null') END,
    CASE WHEN CAST(c.collation AS VARCHAR) IS DISTINCT FROM CAST(o.collation AS VARCHAR)
         THEN 'collation: ' || coalesce(CAST(o.collation AS VARCHAR), 'null') || ' -> ' || coalesce(CAST(c.collation AS VARCHAR), 'null') END,
    CASE WHEN CAST(c.page_verify AS VARCHAR) IS DISTINCT FROM CAST(o.page_verify AS VARCHAR)
         THEN 'page_verify: ' || coalesce(CAST(o.page_verify AS VARCHAR), 'null') || ' -> ' || coalesce(CAST(c.page_verify AS VARCHAR), 'null') END,
    CASE WHEN CAST(c.owner_sid AS VARCHAR) IS DISTINCT FROM CAST(o.owner_sid AS VARCHAR)
         THEN 'owner_sid: ' || coalesce(CAST(o.owner_sid AS VARCHAR), 'null') || ' -> ' || coalesce(CAST(c.owner_sid AS VARCHAR), 'null') END,
    CASE WHEN CAST(c.read_only AS VARCHAR) IS DISTINCT FROM CAST(o.read_only AS VARCHAR)
         THEN 'read_only: ' || coalesce(CAST(o.read_only AS VARCHAR), 'null') || ' -> ' || coalesce(CAST(c.read_only AS VARCHAR), 'null') END,
    CASE WHEN CAST(c.auto_shrink AS VARCHAR) IS DISTINCT FROM CAST(o.auto_shrink AS VARCHAR)
         THEN 'auto_shrink: ' || coalesce(CAST(o.auto_shrink AS VARCHAR), 'null') || ' -> ' || coalesce(CAST(c.auto_shrink AS VARCHAR), 'null') END,
    CASE WHEN CAST(c.auto_close AS VARCHAR) IS DISTINCT FROM CAST(o.auto_close AS VARCHAR)
         THEN 'auto_close: ' || coalesce(CAST(o.auto_close AS VARCHAR), 'null') || ' -> ' || coalesce(CAST(c.auto_close AS VARCHAR), 'null') END,
    CASE WHEN CAST(c.is_encrypted AS VARCHAR) IS DISTINCT FROM CAST(o.is_encrypted AS VARCHAR)
         THEN 'is_encrypted: ' || coalesce(CAST(o.is_encrypted AS VARCHAR), 'null') || ' -> ' || coalesce(CAST(c.is_encrypted AS VARCHAR), 'null') END
         ]) AS text
  FROM cur c JOIN prv o ON o.server_name = c.server_name AND o.next_day = c.day
                       AND o.database_id = c.database_id AND o.database_name = c.database_name
),
events AS (
  SELECT * FROM creates UNION ALL SELECT * FROM drops UNION ALL SELECT * FROM alters WHERE text IS NOT NULL
)
SELECT server_name, CAST(NULL AS BIGINT) AS event_id, start_time, change, database_name,
       database_name AS object_name, login_name, CAST(NULL AS VARCHAR) AS host_name,
       CAST(NULL AS VARCHAR) AS application, text
FROM events
