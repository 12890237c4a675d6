SELECT server_name, version, edition, cpu_count, numa_nodes, memory_kb // 1024 AS memory_mb, max_server_memory_mb,
       max_server_memory_mb <> 2147483647 AS memory_cap_set, max_dop, cost_threshold,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(start_time)) / 3600000000.0) AS BIGINT)
         AS uptime_h
FROM instances
