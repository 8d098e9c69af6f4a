SELECT table_name, ingest_ts, kafka_topic, kafka_partition, kafka_offset, kafka_ts, raw,
       if(kafka_offset < 0, 1, count(*) OVER same_position) AS deliveries,
       if(kafka_offset < 0, 1, count(DISTINCT raw) OVER same_position) AS payloads
FROM all_messages
WINDOW same_position AS (PARTITION BY table_name, kafka_topic, kafka_partition, kafka_offset)
QUALIFY kafka_offset < 0 OR row_number() OVER (same_position ORDER BY ingest_ts, kafka_ts, raw) = 1
