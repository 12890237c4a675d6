SELECT server_name, database_name, schema_name, table_name, index_id, index_name, updates, row_count,
       CAST(round(CAST(reserved_pages AS DECIMAL(38,10)) / 128, 2) AS DECIMAL(18,2)) AS size_mb
FROM indexes
WHERE index_type <> 'HEAP' AND NOT is_primary_key AND NOT is_unique_constraint AND updates > 0
  AND ifnull(seeks, 0) = 0 AND ifnull(scans, 0) = 0 AND ifnull(lookups, 0) = 0
