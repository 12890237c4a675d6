WITH i AS (
  SELECT *, coalesce(seeks, 0) + coalesce(scans, 0) + coalesce(lookups, 0) AS reads FROM indexes
  WHERE index_type IN ('CLUSTERED', 'NONCLUSTERED') AND len(key_columns) > 0
),
p AS (
  SELECT a.server_name, a.database_name, a.schema_name, a.table_name, a.index_id AS index_a, b.index_id AS index_b,
         a.key_columns AS key_columns_a, b.key_columns AS key_columns_b, a.reads AS reads_a, b.reads AS reads_b,
         a.is_primary_key AS pa, b.is_primary_key AS pb, b.is_unique AS ub, a.key_columns = b.key_columns AS same
  FROM i a JOIN i b ON a.server_name = b.server_name AND a.database_name = b.database_name
    AND a.schema_name = b.schema_name AND a.table_name = b.table_name AND a.index_id <> b.index_id
    AND a.key_columns[1:len(b.key_columns)] = b.key_columns
  WHERE CASE WHEN a.key_columns = b.key_columns THEN a.index_id < b.index_id ELSE NOT b.is_primary_key END
)
SELECT server_name, database_name, schema_name, table_name,
       CASE WHEN same THEN 'EXACT_DUPLICATE' ELSE 'PREFIX_OVERLAP' END AS duplicate_type, index_a, index_b,
       key_columns_a, key_columns_b, reads_a, reads_b,
       CASE WHEN same AND reads_a = 0 AND reads_b = 0 THEN 'DROP_EITHER'
            WHEN same AND reads_b = 0 AND NOT pb THEN 'DROP_B'
            WHEN same AND reads_a = 0 AND NOT pa THEN 'DROP_A'
            WHEN same THEN 'REVIEW' WHEN ub THEN 'KEEP_B' WHEN reads_b = 0 THEN 'DROP_B' ELSE 'REVIEW' END AS advice
FROM p
