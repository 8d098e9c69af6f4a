SELECT kafka_topic, kafka_partition, produced_offset, landed_offset,
       greatest(coalesce(produced_offset, -1) - coalesce(landed_offset, -1), 0) AS offset_lag,
       coalesce(skipped, 0) AS missing_offsets
FROM (SELECT kafka_topic, kafka_partition, max(kafka_offset) AS produced_offset
      FROM topic_messages WHERE kafka_offset >= 0 GROUP BY ALL)
FULL JOIN (SELECT kafka_topic, kafka_partition, max(kafka_offset) AS landed_offset,
                  max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS skipped
           FROM all_messages WHERE kafka_offset >= 0 GROUP BY ALL) USING (kafka_topic, kafka_partition)
