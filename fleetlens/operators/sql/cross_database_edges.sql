WITH r AS (SELECT *, list_reverse(string_split(target[2:-2], '].[')) AS p FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, object_references AS s FROM server_objects WHERE object_references IS NOT NULL)))
SELECT server_name, database_name, schema_name, object_name, object_type, p[4] AS target_server, p[3] AS target_database,
       p[2] AS target_schema, p[1] AS target_object
FROM r WHERE CASE WHEN object_type = 'SYNONYM' THEN len(p) >= 3 ELSE len(p) = 4 OR (len(p) = 3 AND p[3] <> database_name) END
