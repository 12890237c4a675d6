WITH s AS (
  SELECT *, regexp_extract_all(plan_xml, '<PlanAffectingConvert [^>]*>') AS e FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, query_stats AS s FROM server_objects WHERE query_stats IS NOT NULL))
  WHERE database_name NOT IN ('master', 'model', 'msdb', 'tempdb') AND plan_xml LIKE '%<PlanAffectingConvert %'
)
SELECT server_name, statement_id, database_name, logical_reads, executions,
       list_sort(list_distinct(list_transform(e, lambda x: regexp_extract(x, 'ConvertIssue="([^"]*)"', 1)))) AS issues,
       len(e) AS expressions, query_text, row_number() OVER (PARTITION BY server_name ORDER BY logical_reads DESC, statement_id) AS rank
FROM s QUALIFY rank <= 50
