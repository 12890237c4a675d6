SELECT server_name, database_name, role_name, member_name, member_type FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, role_members AS s FROM server_objects WHERE role_members IS NOT NULL))
WHERE CASE WHEN database_name IS NULL THEN NOT starts_with(member_name, '##')
           ELSE member_name NOT IN ('dbo', 'guest', 'INFORMATION_SCHEMA', 'sys') END
