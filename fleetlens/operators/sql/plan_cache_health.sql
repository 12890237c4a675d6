WITH p AS (
  SELECT server_name, plan_type, count(*) AS plans, sum(uses)::BIGINT AS total_uses, count(*) FILTER (WHERE uses = 1) AS single_use,
         CAST(round(100 * CAST(count(*) FILTER (WHERE uses = 1) AS DECIMAL(38,10)) / count(*), 1) AS DECIMAL(5,1)) AS single_use_pct,
         CAST(round(CAST(sum(size_bytes) AS DECIMAL(38,10)) / 1048576, 1) AS DECIMAL(18,1)) AS total_mb,
         CAST(round(CAST(ifnull(sum(size_bytes) FILTER (WHERE uses = 1), 0) AS DECIMAL(38,10)) / 1048576, 1) AS DECIMAL(18,1)) AS single_use_mb
  FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, cached_plans AS s FROM server_objects WHERE cached_plans IS NOT NULL)) GROUP BY server_name, plan_type
)
SELECT *, CASE WHEN plan_type = 'Adhoc' AND single_use_pct > 60 THEN 'WARN' ELSE 'OK' END AS status FROM p
