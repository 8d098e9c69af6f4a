"""Metric names published by the exporters of the monitored systems."""

BROKERS = "kafka_brokers"
TOPIC_PARTITIONS = "kafka_topic_partitions"
TOPIC_OFFSET = "kafka_topic_partition_current_offset"
CONSUMER_LAG = "kafka_consumergroup_lag"
INTERNAL_TOPIC_PREFIX = "__"

TASK_SECONDS = "airflow_task_duration_seconds_sum"
TASK_RUNS = "airflow_task_duration_seconds_count"

MEMORY_USED = "ClickHouseAsyncMetrics_MemoryResident"
MEMORY_TOTAL = "ClickHouseAsyncMetrics_OSMemoryTotal"
CORE_PREFIX = "ClickHouseAsyncMetrics_CPUFrequencyMHz_"
CPU_MICROSECONDS = "ClickHouseProfileEvents_OSCPUVirtualTimeMicroseconds"

# Metrics with this prefix or one of these suffixes are cumulative counters, as are topic offsets.
COUNTER_PREFIX = "ClickHouseProfileEvents_"
COUNTER_SUFFIXES = ("_total", "_sum", "_count")

# StatsD names that override the default underscore conversion. The two wildcards match dag_id and task_id.
STATSD_NAMES = {
    "airflow.scheduler_heartbeat": "airflow_scheduler_heartbeat_total",
    "airflow.dag.*.*.duration": "airflow_task_duration_seconds",
    "airflow.ti.finish.*.*.failed": "airflow_task_failures_total",
    "airflow.ti.finish.*.*.success": "airflow_task_success_total",
}
