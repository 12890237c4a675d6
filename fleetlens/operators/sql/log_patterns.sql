WITH e AS (SELECT DISTINCT ON (event_id) * FROM error_log),
l AS (
  SELECT server_name, log_time, text, lower(text) AS t FROM e
  WHERE log_time > TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 24 HOUR
    AND log_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    AND text IS NOT NULL AND length(trim(text)) > 0
),
c AS (
  SELECT *, CASE
    WHEN contains(t, 'memory') THEN 'memory'
    WHEN contains(t, 'login') THEN 'login'
    WHEN contains(t, 'backup') THEN 'backup'
    WHEN contains(t, 'i/o') THEN 'io'
    WHEN contains(t, 'corrupt') OR contains(t, 'checksum') OR contains(t, 'consistency') THEN 'corruption'
    WHEN contains(t, 'suspect') OR contains(t, 'offline') OR contains(t, 'cannot be opened')
      OR contains(t, 'recovery') THEN 'database_state'
    WHEN contains(t, 'autogrow') OR contains(t, 'filegroup is full') OR contains(t, 'allocate space') THEN 'growth'
    WHEN contains(t, 'deadlock') THEN 'deadlock'
    WHEN contains(t, 'error') THEN 'error'
    WHEN contains(t, 'warning') THEN 'warning'
    ELSE 'informational' END AS category
  FROM l
)
SELECT server_name, category, count(*) AS lines, min(log_time) AS first_seen, max(log_time) AS last_seen,
       substr(max(text), 1, 200) AS sample
FROM c GROUP BY 1, 2
