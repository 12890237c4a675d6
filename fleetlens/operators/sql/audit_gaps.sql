WITH a AS (SELECT * FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, audits AS s FROM server_objects WHERE audits IS NOT NULL))),
g(subject, severity) AS (VALUES
  ('FAILED_LOGIN_GROUP', 'CRITICAL'), ('SERVER_ROLE_MEMBER_CHANGE_GROUP', 'CRITICAL'), ('DATABASE_ROLE_MEMBER_CHANGE_GROUP', 'HIGH'),
  ('SCHEMA_OBJECT_PERMISSION_CHANGE_GROUP', 'HIGH'), ('SUCCESSFUL_LOGIN_GROUP', 'MEDIUM'), ('SERVER_OBJECT_CHANGE_GROUP', 'MEDIUM'))
SELECT i.server_name, 'MISSING_GROUP' AS finding, subject, severity FROM instances i, g
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.server_name = i.server_name AND a.specification_enabled AND list_contains(a.action_groups, g.subject))
UNION ALL SELECT server_name, 'STOPPED_AUDIT', audit_name, 'WARN' FROM a WHERE NOT is_started
UNION ALL SELECT server_name, 'DISABLED_SPECIFICATION', specification_name, 'WARN' FROM a WHERE NOT specification_enabled
UNION ALL SELECT server_name, 'NO_AUDIT', NULL, 'CRITICAL' FROM instances WHERE server_name NOT IN (SELECT server_name FROM a)
