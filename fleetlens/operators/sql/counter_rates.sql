WITH p AS (SELECT * FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, perf_counters AS s FROM server_records WHERE perf_counters IS NOT NULL))),
t AS (SELECT server_name, list_sort(list(DISTINCT collection_time))[-2:] AS ts FROM p GROUP BY ALL)
SELECT b.server_name, b.object_name, b.counter_name, b.instance_name, 'point' AS kind, b.value, NULL::DECIMAL(18,2) AS per_second
FROM p b JOIN t ON t.server_name = b.server_name AND b.collection_time = ts[-1] WHERE b.counter_type = 65792
UNION ALL
SELECT b.server_name, b.object_name, b.counter_name, b.instance_name, 'rate', b.value - a.value,
       CAST((200 * (b.value - a.value) + s) // (2 * s) * 0.01 AS DECIMAL(18,2))
FROM (SELECT *, date_sub('second', ts[-2], ts[-1]) AS s FROM t) t JOIN p b ON t.server_name = b.server_name AND b.collection_time = ts[-1]
JOIN p a ON a.server_name = b.server_name AND a.collection_time = ts[-2] AND a.object_name = b.object_name
 AND a.counter_name = b.counter_name AND a.instance_name = b.instance_name
WHERE b.counter_type = 272696576 AND b.value >= a.value
