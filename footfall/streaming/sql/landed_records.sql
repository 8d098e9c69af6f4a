SELECT *, date_trunc('second', kafka_ts) AS kafka_msg_ts
FROM (SELECT table_name, TIMESTAMP '2025-03-12' AS ingest_ts, kafka_topic, kafka_partition, kafka_offset,
             coalesce(kafka_ts, ingest_ts) AS kafka_ts, raw
      FROM decoded_records JOIN feed_names USING (kafka_topic))
