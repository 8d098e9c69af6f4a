WITH stopped AS (
    SELECT table_name, kafka_topic, kafka_partition, max(kafka_offset) AS resume_after, count(*) AS held
    FROM all_messages GROUP BY ALL
)
SELECT kafka_topic, kafka_partition, resume_after, count(*) AS records_read,
       count(DISTINCT kafka_offset) FILTER (resume_after IS NULL OR kafka_offset > resume_after) AS appended,
       coalesce(held, 0) + appended AS rows_after, greatest(resume_after, max(kafka_offset)) AS last_offset
FROM topic_messages JOIN feed_names USING (kafka_topic)
LEFT JOIN stopped USING (table_name, kafka_topic, kafka_partition)
GROUP BY kafka_topic, kafka_partition, resume_after, held
