SELECT kafka_topic, kafka_partition, kafka_offset, make_timestamp(timestamp_ms * 1000) AS kafka_ts,
       coalesce(decode(payload), '') AS raw
FROM topic_messages
