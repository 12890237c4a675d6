WITH e AS (SELECT DISTINCT ON (event_id) * FROM error_log)
SELECT e.event_id, e.server_name, e.log_time, e.text, i.is_clustered,
       CASE WHEN e.log_time >= i.start_time THEN
         CAST(trunc((epoch_us(e.log_time) - epoch_us(i.start_time)) / 3600000000.0) AS BIGINT) END AS uptime_h
FROM e LEFT JOIN instances i ON i.server_name = e.server_name
WHERE lower(e.text) LIKE '%failover%' OR lower(e.text) LIKE '%failed over%'
