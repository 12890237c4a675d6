WITH f AS (SELECT DISTINCT ON (server_name, collection_time, database_id, file_id) * FROM db_files),
p AS (SELECT DISTINCT ON (server_name, collection_time, database_id) * FROM db_props),
s AS (
  SELECT f.server_name, f.database_id, f.file_id, f.collection_time, f.size_pages, f.max_pages, p.state
  FROM f LEFT JOIN p ON p.server_name = f.server_name AND p.collection_time = f.collection_time
                    AND p.database_id = f.database_id
),
l AS (
  SELECT *, lag(size_pages) OVER w AS ps, lag(max_pages) OVER w AS pm, lag(state) OVER w AS pst,
         row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY server_name, database_id, file_id ORDER BY collection_time)
),
v AS (
  SELECT * FROM l
  WHERE n = 1 OR size_pages IS DISTINCT FROM ps OR max_pages IS DISTINCT FROM pm OR state IS DISTINCT FROM pst
)
SELECT server_name, database_id, file_id, size_pages, max_pages, state, collection_time AS valid_from,
       lead(collection_time) OVER (PARTITION BY server_name, database_id, file_id ORDER BY collection_time) AS valid_to
FROM v
