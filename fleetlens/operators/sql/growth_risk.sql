WITH f AS (SELECT DISTINCT ON (server_name, collection_time, database_id, file_id) * FROM db_files),
l AS (
  SELECT * FROM f
  WHERE CAST(collection_time AS DATE) = (SELECT max(CAST(g.collection_time AS DATE)) FROM f g
                                         WHERE g.server_name = f.server_name)
),
a AS (
  SELECT server_name, database_id, max(database_name) AS database_name, sum(size_pages) AS s,
         coalesce(sum(max_pages) FILTER (WHERE max_pages > 0), 0) AS lim,
         bool_or(max_pages = -1) AS has_unlimited_file
  FROM l GROUP BY server_name, database_id
),
p AS (
  SELECT *, CASE WHEN lim <> 0 THEN TRY_CAST(round(100 * CAST(s AS DECIMAL(38,6)) / lim, 2) AS DECIMAL(18,2)) END AS pct
  FROM a
)
SELECT server_name, database_id, database_name, s * 8 / 1024.0 AS size_mb, lim * 8 / 1024.0 AS limit_mb, pct,
       has_unlimited_file,
       CASE WHEN lim = 0 THEN 'UNLIMITED' WHEN s >= lim THEN 'AT_LIMIT'
            WHEN 100.0 * s / lim >= 85 THEN 'NEAR_LIMIT' ELSE 'OK' END AS status
FROM p
