SELECT topic, eval_ts, sum(per_second) AS messages_per_second, count(*) AS series_count
FROM minute_readings
WHERE metric = 'kafka_topic_partition_current_offset' AND per_second IS NOT NULL
  AND NOT starts_with(coalesce(topic, ''), '__')
GROUP BY ALL
