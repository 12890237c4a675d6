SELECT server_name, database_name, 'QUERY_STORE' AS feature, w AS warning FROM (
  SELECT *, CASE WHEN actual_state = 'OFF' THEN 'OFF' WHEN actual_state = 'READ_ONLY' AND readonly_reason <> 0 THEN 'FORCED_READ_ONLY'
                 WHEN max_mb <> 0 AND used_mb > 0.8 * max_mb THEN 'NEARLY_FULL' WHEN desired_state <> actual_state THEN 'STATE_MISMATCH' END AS w
  FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, query_store_options AS s FROM server_objects WHERE query_store_options IS NOT NULL))) WHERE w IS NOT NULL
UNION ALL
SELECT server_name, database_name, job_type, CASE WHEN retention_minutes IS NULL THEN 'NO_RETENTION' ELSE 'SHORT_RETENTION' END
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, change_capture AS s FROM server_objects WHERE change_capture IS NOT NULL)) WHERE (job_type = 'capture' AND retention_minutes IS NULL) OR retention_minutes < 1440
UNION ALL
SELECT server_name, NULL, 'RESOURCE_GOVERNOR', 'NO_CLASSIFIER' FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, configs AS s FROM server_objects WHERE configs IS NOT NULL)) GROUP BY server_name
HAVING max(value_in_use) FILTER (WHERE name = 'resource governor') = 1
   AND ifnull(max(value_in_use) FILTER (WHERE name = 'resource governor classifier'), 0) <> 1
