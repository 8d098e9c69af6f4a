WITH operands AS (
    SELECT instance_name, eval_ts,
           max(level) FILTER (metric = 'ClickHouseAsyncMetrics_MemoryResident') AS used,
           max(level) FILTER (metric = 'ClickHouseAsyncMetrics_OSMemoryTotal') AS available,
           max(per_second) FILTER (metric = 'ClickHouseProfileEvents_OSCPUVirtualTimeMicroseconds'
                                   AND window_seconds = 60) AS busy,
           count(DISTINCT metric) FILTER (starts_with(metric, 'ClickHouseAsyncMetrics_CPUFrequencyMHz_'))
               AS cores
    FROM series_readings
    WHERE step = 60 AND coalesce(topic, topic_partition, consumergroup, dag_id, task_id) IS NULL
    GROUP BY ALL
)
SELECT instance_name, eval_ts, 100 * used / nullif(available, 0) AS memory_pct,
       busy / 10000 / nullif(cores, 0) AS cpu_pct
FROM operands
WHERE coalesce(memory_pct, cpu_pct) IS NOT NULL
