SELECT instance_name, eval_ts, sum(level) FILTER (metric = 'kafka_brokers') AS brokers,
       count(DISTINCT topic) FILTER (metric = 'kafka_topic_partitions') AS topics,
       sum(level) FILTER (metric = 'kafka_topic_partitions') AS total_partitions,
       count(DISTINCT consumergroup) FILTER (metric = 'kafka_consumergroup_lag') AS consumer_groups,
       sum(level) FILTER (metric = 'kafka_consumergroup_lag') AS total_lag
FROM minute_readings
WHERE metric IN ('kafka_brokers', 'kafka_topic_partitions', 'kafka_consumergroup_lag')
GROUP BY ALL
