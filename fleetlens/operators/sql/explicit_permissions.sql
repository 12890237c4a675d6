SELECT server_name, database_name, grantee_name, grantee_type, state, permission_name, class, schema_name, object_name, column_name
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, permissions AS s FROM server_objects WHERE permissions IS NOT NULL))
WHERE (database_name IS NOT NULL AND class IN ('DATABASE', 'SCHEMA', 'OBJECT_OR_COLUMN') AND grantee_type <> 'DATABASE_ROLE'
       AND grantee_name NOT IN ('public', 'sys', 'INFORMATION_SCHEMA', 'guest', 'dbo'))
   OR (database_name IS NULL AND state <> 'GRANT' AND NOT starts_with(grantee_name, '##')
       AND NOT starts_with(grantee_name, 'NT AUTHORITY') AND NOT starts_with(grantee_name, 'NT SERVICE'))
