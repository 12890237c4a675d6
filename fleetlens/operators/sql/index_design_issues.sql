WITH m AS (
  SELECT server_name, database_name, schema_name, table_name, 'TOO_MANY_INDEXES' AS issue, NULL::INTEGER AS index_id, count(*) AS metric,
         CASE WHEN count(*) > 30 THEN 'CRITICAL' WHEN count(*) > 20 THEN 'WARN' WHEN count(*) > 10 THEN 'INFO' END AS status
  FROM indexes WHERE index_type IN ('CLUSTERED', 'NONCLUSTERED') AND NOT is_disabled GROUP BY ALL
  UNION ALL
  SELECT server_name, database_name, schema_name, table_name, 'WIDE_KEY_COLUMNS', index_id, w,
         CASE WHEN w > 1700 THEN 'CRITICAL' WHEN w > 900 THEN 'WARN' WHEN w > 450 THEN 'INFO' END
  FROM (SELECT *, coalesce(list_sum(list_transform(key_lengths, lambda x: CASE WHEN x = -1 THEN 900 ELSE x END)), 0)::BIGINT AS w
        FROM indexes WHERE index_type IN ('CLUSTERED', 'NONCLUSTERED'))
  UNION ALL
  SELECT server_name, s.database_name, s.schema_name, s.table_name, 'MISSING_INDEX_FLOOD', NULL, count(*),
         CASE WHEN count(*) >= 10 THEN 'WARN' WHEN count(*) >= 5 THEN 'INFO' END
  FROM (SELECT server_name, missing_indexes AS s FROM server_objects WHERE missing_indexes IS NOT NULL) GROUP BY ALL
)
SELECT * FROM m WHERE status IS NOT NULL
