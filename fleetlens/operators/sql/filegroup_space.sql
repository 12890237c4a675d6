WITH f AS (SELECT DISTINCT ON (server_name, collection_time, database_id, file_id) * FROM db_files),
l AS (
  SELECT * FROM f
  WHERE collection_time = (SELECT max(g.collection_time) FROM f g WHERE g.server_name = f.server_name)
    AND filegroup IS NOT NULL AND database_id <> 2
),
a AS (
  SELECT server_name, database_id, max(database_name) AS database_name, filegroup, count(*) AS files,
         sum(size_pages) AS s, sum(coalesce(used_pages, size_pages)) AS u
  FROM l GROUP BY server_name, database_id, filegroup
)
SELECT server_name, database_id, database_name, filegroup, files,
       CAST(round(CAST(s AS DECIMAL(38,6)) / 128, 2) AS DECIMAL(18,2)) AS size_mb,
       CAST(round(CAST(u AS DECIMAL(38,6)) / 128, 2) AS DECIMAL(18,2)) AS used_mb,
       CAST(round(CAST(greatest(s - u, 0) AS DECIMAL(38,6)) / 128, 2) AS DECIMAL(18,2)) AS free_mb,
       CASE WHEN s <> 0 THEN CAST(round(100 * CAST(greatest(s - u, 0) AS DECIMAL(38,6)) / s, 2) AS DECIMAL(5,2)) END
         AS free_pct
FROM a
