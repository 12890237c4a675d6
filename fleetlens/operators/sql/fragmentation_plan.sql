SELECT server_name, database_name, schema_name, table_name, index_id, index_name,
       CAST(round(CAST(fragmentation_pct AS DECIMAL(38,10)), 1) AS DECIMAL(5,1)) AS fragmentation_pct, used_pages,
       CASE WHEN fragmentation_pct >= 30 THEN 'REBUILD' ELSE 'REORGANIZE' END AS action
FROM indexes WHERE index_type <> 'HEAP' AND used_pages >= 1000 AND fragmentation_pct >= 10
