SELECT table_name,
       row_number() OVER (PARTITION BY table_name
                          ORDER BY kafka_offset, kafka_partition, kafka_ts, kafka_topic, raw)::INT AS place,
       kafka_topic, kafka_partition, kafka_offset, kafka_ts, raw
FROM all_messages
QUALIFY place <= 5
