WITH a AS (SELECT * FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, alerts AS s FROM server_objects WHERE alerts IS NOT NULL)))
SELECT i.server_name, 'NO_ALERT' AS finding, s::INTEGER AS severity, NULL::VARCHAR AS alert_name, CASE WHEN s >= 19 THEN 'CRITICAL' ELSE 'WARN' END AS status
FROM instances i, range(17, 26) r(s) WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.server_name = i.server_name AND a.enabled AND a.severity = s)
UNION ALL SELECT server_name, 'DISABLED', severity, alert_name, 'INFO' FROM a WHERE NOT enabled
UNION ALL SELECT server_name, 'NO_RECIPIENT', severity, alert_name, 'WARN' FROM a WHERE enabled AND len(recipients) = 0
