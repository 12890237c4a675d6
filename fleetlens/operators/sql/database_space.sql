WITH f AS (SELECT DISTINCT ON (server_name, collection_time, database_id, file_id) * FROM db_files),
p AS (
  SELECT server_name, collection_time, database_id, database_name, file_type, size_pages,
         coalesce(used_pages, size_pages) AS used, greatest(size_pages - coalesce(used_pages, size_pages), 0) AS free
  FROM f
),
a AS (
  SELECT server_name, collection_time, database_id, max(database_name) AS database_name,
         count(*) FILTER (WHERE file_type = 'ROWS') AS data_files,
         count(*) FILTER (WHERE file_type = 'LOG') AS log_files,
         coalesce(sum(size_pages) FILTER (WHERE file_type = 'ROWS'), 0) AS ds,
         coalesce(sum(used) FILTER (WHERE file_type = 'ROWS'), 0) AS du,
         coalesce(sum(free) FILTER (WHERE file_type = 'ROWS'), 0) AS df,
         coalesce(sum(size_pages) FILTER (WHERE file_type = 'LOG'), 0) AS ls,
         coalesce(sum(used) FILTER (WHERE file_type = 'LOG'), 0) AS lu,
         coalesce(sum(free) FILTER (WHERE file_type = 'LOG'), 0) AS lf
  FROM p GROUP BY 1, 2, 3
)
SELECT server_name, collection_time, database_id, database_name, data_files, log_files,
       CAST(round(CAST(ds AS DECIMAL(38,6)) / 128, 2) AS DECIMAL(18,2)) AS data_mb,
       CAST(round(CAST(du AS DECIMAL(38,6)) / 128, 2) AS DECIMAL(18,2)) AS data_used_mb,
       CASE WHEN ds <> 0 THEN CAST(round(100 * CAST(df AS DECIMAL(38,6)) / ds, 2) AS DECIMAL(5,2)) END AS data_free_pct,
       CAST(round(CAST(ls AS DECIMAL(38,6)) / 128, 2) AS DECIMAL(18,2)) AS log_mb,
       CAST(round(CAST(lu AS DECIMAL(38,6)) / 128, 2) AS DECIMAL(18,2)) AS log_used_mb,
       CASE WHEN ls <> 0 THEN CAST(round(100 * CAST(lf AS DECIMAL(38,6)) / ls, 2) AS DECIMAL(5,2)) END AS log_free_pct,
       CAST(round(CAST(ds + ls AS DECIMAL(38,6)) / 128, 2) AS DECIMAL(18,2)) AS total_mb,
       CAST(round(CAST(df + lf AS DECIMAL(38,6)) / 128, 2) AS DECIMAL(18,2)) AS total_free_mb
FROM a
