-- `target` is the instance and the labels as one value, in which nulls are equal.
SELECT DISTINCT *, epoch_us(sample_ts) AS micros,
       to_json([instance_name, topic, topic_partition, consumergroup, dag_id, task_id])::VARCHAR AS target
FROM metric_samples
WHERE isfinite(sample_value)
