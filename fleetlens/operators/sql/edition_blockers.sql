WITH r AS (SELECT * FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, replicas AS s FROM server_objects WHERE replicas IS NOT NULL))), c AS (SELECT * FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, configs AS s FROM server_objects WHERE configs IS NOT NULL))), cc AS (SELECT * FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, change_capture AS s FROM server_objects WHERE change_capture IS NOT NULL))),
u AS (
  SELECT server_name, 'readable secondary replicas' AS feature, database_name AS o FROM r WHERE role = 'SECONDARY' AND readable IN ('READ_ONLY', 'ALL')
  UNION SELECT server_name, 'availability groups of several databases', group_name FROM r GROUP BY ALL HAVING count(DISTINCT database_name) > 1
  UNION SELECT server_name, 'resource governor', name FROM c WHERE name = 'resource governor' AND value_in_use <> 0
  UNION SELECT server_name, 'change data capture', database_name FROM cc WHERE job_type = 'capture'
  UNION SELECT server_name, 'row or page compression', concat_ws('.', database_name, schema_name, table_name) FROM indexes WHERE compression IN ('ROW', 'PAGE')
  UNION SELECT server_name, 'clustered columnstore indexes', concat_ws('.', database_name, schema_name, table_name) FROM indexes WHERE index_type = 'CLUSTERED COLUMNSTORE'
  UNION SELECT server_name, 'database encryption', database_name FROM db_props p WHERE database_id > 4 AND (ifnull(is_encrypted, false) OR encryption_state BETWEEN 2 AND 5)
    AND collection_time::DATE = (SELECT max(collection_time::DATE) FROM db_props q WHERE q.server_name = p.server_name)
),
f(feature, effect, seen) AS (VALUES
  ('database encryption', 'BLOCKED', true), ('readable secondary replicas', 'BLOCKED', true), ('availability groups of several databases', 'BLOCKED', true),
  ('row or page compression', 'WARNED', true), ('clustered columnstore indexes', 'WARNED', true), ('change data capture', 'WARNED', true),
  ('resource governor', 'WARNED', NULL), ('external scripts', 'WARNED', false), ('archive to cloud storage', 'WARNED', false),
  ('database snapshots', 'WARNED', false), ('memory-optimized tables', 'WARNED', false), ('online index rebuilds', 'WARNED', false)),
g AS (
  SELECT i.server_name, i.edition, f.feature, f.effect,
         ifnull(f.seen, EXISTS (SELECT 1 FROM c WHERE c.server_name = i.server_name AND c.name = 'resource governor')) AS seen,
         ifnull((SELECT list_sort(list(o)) FROM u WHERE u.server_name = i.server_name AND u.feature = f.feature), []) AS used_by
  FROM (SELECT DISTINCT server_name, edition FROM instances) i, f
)
SELECT server_name, edition, feature, CASE WHEN seen THEN len(used_by) > 0 END AS in_use, used_by,
       CASE WHEN NOT seen THEN 'UNKNOWN' WHEN len(used_by) > 0 THEN effect ELSE 'UNAFFECTED' END AS downgrade
FROM g
