SELECT * EXCLUDE (window_seconds, per_second, target, step, checked)
FROM minute_readings
WHERE NOT regexp_matches(metric, '^ClickHouseProfileEvents_|_(total|sum|count)$')
  AND metric <> 'kafka_topic_partition_current_offset'
