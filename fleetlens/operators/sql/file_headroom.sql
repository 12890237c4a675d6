WITH f AS (SELECT DISTINCT ON (server_name, collection_time, database_id, file_id) * FROM db_files),
l AS (
  SELECT * FROM f
  WHERE CAST(collection_time AS DATE) = (SELECT max(CAST(g.collection_time AS DATE)) FROM f g
                                         WHERE g.server_name = f.server_name)
)
SELECT server_name, database_id, file_id, database_name, logical_name,
       CASE WHEN strpos(path, ':') > 0 THEN upper(substr(path, 1, strpos(path, ':'))) END AS drive,
       size_pages * 8 / 1024.0 AS size_mb,
       CASE WHEN max_pages <> -1 THEN max_pages * 8 / 1024.0 END AS max_mb,
       CASE WHEN is_percent_growth THEN CAST(growth AS VARCHAR) || '%'
            ELSE CAST(growth * 8 // 1024 AS VARCHAR) || ' MB' END AS growth_text,
       CASE WHEN max_pages = -1 THEN 'UNLIMITED'
            WHEN size_pages >= max_pages THEN 'AT_LIMIT'
            WHEN (max_pages - size_pages) * 8 / 1024.0 < 1024 THEN 'NEAR_LIMIT'
            ELSE 'OK' END AS status
FROM l
