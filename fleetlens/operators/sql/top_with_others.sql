WITH d AS (
  SELECT server_name, database_name, count(*) AS backups, sum(bytes) / 1073741824.0 AS total_gb
  FROM backups GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY total_gb DESC, database_name) AS rank FROM d)
SELECT server_name, database_name, CAST(rank AS INTEGER) AS rank, CAST(1 AS BIGINT) AS folded, backups, total_gb
FROM r WHERE rank <= 15
UNION ALL
SELECT server_name, 'OTHERS', NULL, count(*), CAST(sum(backups) AS BIGINT), sum(total_gb)
FROM r WHERE rank > 15 GROUP BY server_name
