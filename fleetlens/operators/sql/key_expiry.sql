WITH c AS (
  SELECT *, date_diff('day', TIMESTAMPTZ '2024-04-01 00:00:00+00', expires_at) AS days_left FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, certificates AS s FROM server_objects WHERE certificates IS NOT NULL))
  WHERE NOT starts_with(certificate_name, '##')
)
SELECT server_name, database_name, certificate_name, expires_at, days_left,
       CASE WHEN expires_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 'EXPIRED' WHEN days_left <= 30 THEN 'CRITICAL'
            WHEN days_left <= 90 THEN 'WARNING' ELSE 'OK' END AS status,
       list_sort(list_distinct(ifnull(protects, []))) AS protects, key_backup_at IS NOT NULL AS key_backed_up
FROM c
