SELECT server_name, database_name, schema_name, table_name, index_id, index_name,
       ifnull(seeks, 0) + ifnull(scans, 0) + ifnull(lookups, 0) AS reads, ifnull(updates, 0) AS updates,
       CASE WHEN ifnull(seeks, 0) + ifnull(scans, 0) + ifnull(lookups, 0) = 0 AND updates > 0 THEN 'WRITE_ONLY'
            WHEN ifnull(scans, 0) > 10 * ifnull(seeks, 0) THEN 'SCAN_HEAVY' ELSE 'NORMAL' END AS pattern
FROM indexes WHERE NOT (seeks IS NULL AND scans IS NULL AND lookups IS NULL AND updates IS NULL)
