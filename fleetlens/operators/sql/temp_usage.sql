WITH f AS (SELECT DISTINCT ON (server_name, collection_time, database_id, file_id) * FROM db_files WHERE database_id = 2)
SELECT server_name, collection_time, file_id, logical_name,
       size_pages * 8.0 / 1024 AS size_mb,
       (size_pages - used_pages) * 8.0 / 1024 AS free_mb,
       used_pages * 8.0 / 1024 AS used_mb,
       CAST(NULL AS DOUBLE) AS user_mb, CAST(NULL AS DOUBLE) AS internal_mb, CAST(NULL AS DOUBLE) AS version_store_mb,
       CASE WHEN size_pages <> 0
            THEN CAST(round(100 * CAST(used_pages AS DECIMAL(38,10)) / size_pages, 2) AS DECIMAL(5,2)) END AS used_pct
FROM f
