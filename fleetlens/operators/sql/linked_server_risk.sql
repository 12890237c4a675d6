SELECT server_name, linked_server, ifnull(local_login, '(any login)') AS local_login, remote_login,
       CASE WHEN remote_login IS NOT NULL THEN 'HIGH' WHEN uses_self THEN 'MEDIUM' WHEN NOT uses_self THEN 'LOW' ELSE 'UNKNOWN' END AS risk
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, linked_logins AS s FROM server_objects WHERE linked_logins IS NOT NULL))
