WITH f AS (SELECT DISTINCT ON (server_name, collection_time, database_id, file_id) * FROM db_files),
pts AS (
  SELECT server_name, database_id, collection_time, sum(size_pages) * 8 / 1024.0 AS y
  FROM f
  WHERE collection_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY
    AND collection_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY 1, 2, 3
),
xy AS (
  SELECT *, (epoch_us(collection_time) - epoch_us(min(collection_time) OVER (PARTITION BY server_name, database_id)))
            / 86400000000.0 AS x
  FROM pts
)
SELECT server_name, database_id, count(*) AS points, arg_max(y, collection_time) AS latest_mb,
       coalesce(regr_slope(y, x), 0.0) AS slope_mb_per_day
FROM xy GROUP BY server_name, database_id HAVING count(*) >= 3
