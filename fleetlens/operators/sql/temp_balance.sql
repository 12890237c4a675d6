WITH f AS (SELECT DISTINCT ON (server_name, collection_time, database_id, file_id) * FROM db_files),
l AS (
  SELECT * FROM f
  WHERE CAST(collection_time AS DATE) = (SELECT max(CAST(g.collection_time AS DATE)) FROM f g
                                         WHERE g.server_name = f.server_name)
    AND database_id = 2 AND file_type = 'ROWS'
),
a AS (
  SELECT server_name, count(*) AS files, count(DISTINCT size_pages) > 1 AS uneven_size,
         count(DISTINCT (growth, is_percent_growth)) > 1 AS uneven_growth, bool_or(is_percent_growth) AS percent_growth
  FROM l GROUP BY server_name
)
SELECT a.server_name, a.files, CAST(least(i.cpu_count, 8) AS INTEGER) AS target,
       CASE WHEN a.files < least(i.cpu_count, 8) THEN 'TOO_FEW' WHEN a.files > least(i.cpu_count, 8) THEN 'EXCESS'
            ELSE 'OK' END AS count_status,
       a.uneven_size, a.uneven_growth, a.percent_growth
FROM a JOIN instances i ON i.server_name = a.server_name
