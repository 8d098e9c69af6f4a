SELECT * EXCLUDE (level, target, step, checked)
FROM series_readings
WHERE step = 60 AND per_second IS NOT NULL
  AND (regexp_matches(metric, '^ClickHouseProfileEvents_|_(total|sum|count)$')
       OR metric = 'kafka_topic_partition_current_offset')
