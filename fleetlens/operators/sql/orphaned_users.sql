SELECT server_name, database_name, user_name, user_type,
       EXISTS (SELECT 1 FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, logins AS s FROM server_objects WHERE logins IS NOT NULL)) l WHERE l.server_name = u.server_name AND l.login_name = u.user_name) AS can_relink
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, db_users AS s FROM server_objects WHERE db_users IS NOT NULL)) u
WHERE user_type IN ('SQL_USER', 'WINDOWS_USER') AND sid IS NOT NULL AND user_name NOT IN ('dbo', 'guest', 'INFORMATION_SCHEMA', 'sys')
  AND NOT EXISTS (SELECT 1 FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, logins AS s FROM server_objects WHERE logins IS NOT NULL)) l WHERE l.server_name = u.server_name AND lower(l.sid) = lower(u.sid))
