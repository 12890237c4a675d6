SELECT server_name, database_name, schema_name, table_name, index_type,
       CAST(round(CAST(reserved_pages AS DECIMAL(38,10)) / 128, 2) AS DECIMAL(18,2)) AS reserved_mb,
       CAST(round(CAST(used_pages AS DECIMAL(38,10)) / 128, 2) AS DECIMAL(18,2)) AS used_mb, row_count, partitions
FROM indexes WHERE index_type IN ('HEAP', 'CLUSTERED') AND compression = 'NONE'
