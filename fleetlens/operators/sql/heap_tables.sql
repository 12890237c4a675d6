SELECT server_name, database_name, schema_name, table_name, row_count,
       CAST(round(CAST(reserved_pages AS DECIMAL(38,10)) / 128, 2) AS DECIMAL(18,2)) AS reserved_mb,
       ifnull(forwarded_fetches, 0) AS forwarded_fetches,
       EXISTS (SELECT 1 FROM indexes k WHERE k.is_primary_key AND (k.server_name, k.database_name, k.schema_name, k.table_name)
               = (h.server_name, h.database_name, h.schema_name, h.table_name)) AS has_primary_key
FROM indexes h WHERE index_type = 'HEAP' AND row_count > 0
