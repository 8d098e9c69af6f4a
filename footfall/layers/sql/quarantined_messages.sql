SELECT typed_name || '_errors' AS table_name, ingest_ts, typed_messages.kafka_topic, kafka_partition,
       kafka_offset, kafka_ts, raw, array_to_string(parse_errors, ',') AS error_reason
FROM typed_messages JOIN feed_names USING (table_name)
WHERE parse_errors <> []
