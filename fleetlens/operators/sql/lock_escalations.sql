SELECT server_name, database_name, schema_name, table_name, sum(lock_escalations)::BIGINT AS lock_escalations,
       ifnull(sum(row_locks), 0)::BIGINT AS row_locks, ifnull(sum(page_locks), 0)::BIGINT AS page_locks,
       ifnull(sum(row_lock_waits), 0)::BIGINT AS row_lock_waits, ifnull(sum(page_lock_waits), 0)::BIGINT AS page_lock_waits,
       CAST((ifnull(sum(row_lock_wait_ms), 0) + 5) // 10 * 0.01 AS DECIMAL(18,2)) AS row_wait_s,
       CAST((ifnull(sum(page_lock_wait_ms), 0) + 5) // 10 * 0.01 AS DECIMAL(18,2)) AS page_wait_s,
       row_number() OVER (PARTITION BY server_name ORDER BY sum(lock_escalations) DESC, database_name, schema_name, table_name) AS rank
FROM indexes WHERE lock_escalations > 0 GROUP BY server_name, database_name, schema_name, table_name QUALIFY rank <= 30
