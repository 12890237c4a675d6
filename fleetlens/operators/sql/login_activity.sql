WITH s AS (SELECT DISTINCT ON (server_name, session_id, login_time) * FROM sessions),
a AS (
  SELECT server_name, login_name, count(*) AS sessions, min(login_time) AS first_login,
         max(login_time) AS last_login
  FROM s GROUP BY server_name, login_name
),
l AS (
  SELECT * FROM (
    SELECT server_name, login_name, host_name, program_name,
           row_number() OVER (PARTITION BY server_name, login_name ORDER BY login_time DESC, session_id DESC) AS rn
    FROM s) WHERE rn = 1
)
SELECT a.server_name, a.login_name, a.sessions, a.first_login, a.last_login, l.host_name AS last_host,
       l.program_name AS last_program
FROM a JOIN l ON l.server_name = a.server_name AND l.login_name IS NOT DISTINCT FROM a.login_name
