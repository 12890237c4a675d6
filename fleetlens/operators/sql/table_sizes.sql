SELECT server_name, database_name, schema_name, table_name, row_count,
       CAST(round(CAST(reserved_pages AS DECIMAL(38,10)) / 128, 2) AS DECIMAL(18,2)) AS total_mb, index_type = 'HEAP' AS is_heap,
       row_number() OVER (PARTITION BY server_name, database_name ORDER BY reserved_pages DESC, schema_name, table_name) AS rank
FROM indexes WHERE index_type IN ('HEAP', 'CLUSTERED', 'CLUSTERED COLUMNSTORE') QUALIFY rank <= 20
