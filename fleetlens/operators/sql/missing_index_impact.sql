SELECT s.suggestion_id, server_name, s.database_name, s.schema_name, s.table_name,
       list_concat(ifnull(s.equality_columns, []), ifnull(s.inequality_columns, [])) AS suggested_keys, s.included_columns,
       s.seeks * s.avg_cost * s.avg_impact_pct / 100 AS impact
FROM (SELECT server_name, missing_indexes AS s FROM server_objects WHERE missing_indexes IS NOT NULL)
