SELECT server_name, login_name, login_type, is_disabled,
       CASE WHEN login_name = 'sa' AND NOT is_disabled THEN 'SA_ENABLED' WHEN login_type = 'SQL_LOGIN' AND NOT is_policy_checked THEN 'PASSWORD_POLICY_OFF'
            WHEN login_type = 'SQL_LOGIN' AND NOT is_expiration_checked THEN 'EXPIRATION_OFF' END AS password_risk,
       CASE WHEN login_name = 'sa' THEN 'HIGH' WHEN login_type = 'SQL_LOGIN' AND NOT is_disabled THEN 'MEDIUM'
            WHEN login_type IN ('SQL_LOGIN', 'WINDOWS_LOGIN') THEN 'LOW' ELSE 'INFO' END AS migration_risk
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, logins AS s FROM server_objects WHERE logins IS NOT NULL))
WHERE NOT starts_with(login_name, '##') AND NOT starts_with(login_name, 'NT SERVICE\') AND NOT starts_with(login_name, 'NT AUTHORITY\')
