WITH u AS (
  SELECT server_name, login_name, bool_or(auth_scheme = 'SQL') AS sql_auth,
         bool_or(auth_scheme IN ('NTLM', 'KERBEROS')) AS domain_auth
  FROM sessions WHERE is_user AND login_name IS NOT NULL GROUP BY 1, 2
),
t AS (
  SELECT server_name, login_name,
         CASE WHEN sql_auth THEN 'SQL_LOGIN' WHEN domain_auth THEN 'WINDOWS_LOGIN' ELSE 'UNKNOWN' END AS login_type
  FROM u
)
SELECT server_name, login_name, login_type, false AS is_disabled,
       CASE WHEN login_name = 'sa' THEN 'SA_ENABLED' END AS password_risk,
       CASE WHEN login_name = 'sa' THEN 'HIGH' WHEN login_type = 'SQL_LOGIN' THEN 'MEDIUM' WHEN login_type = 'WINDOWS_LOGIN' THEN 'LOW'
            ELSE 'INFO' END AS migration_risk
FROM t
WHERE NOT starts_with(login_name, '##') AND NOT starts_with(login_name, 'NT SERVICE\') AND NOT starts_with(login_name, 'NT AUTHORITY\')
