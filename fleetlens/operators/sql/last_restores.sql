WITH r AS (SELECT DISTINCT ON (server_name, database_name) * FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, restores AS s FROM server_records WHERE restores IS NOT NULL)) ORDER BY restored_at DESC, restore_id DESC)
SELECT r.server_name, r.database_name, restored_at, date_diff('day', restored_at, TIMESTAMPTZ '2024-04-01 00:00:00+00') AS days_since,
       CASE restore_type WHEN 'D' THEN 'Full' WHEN 'I' THEN 'Differential' WHEN 'L' THEN 'Log' ELSE restore_type END AS restore_type,
       b.database_name AS source_database, b.finished_at AS backup_finished_at, date_diff('day', b.finished_at, restored_at) AS backup_age_days
FROM r LEFT JOIN backups b USING (backup_id)
