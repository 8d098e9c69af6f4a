SELECT runs.instance_name, runs.topic, runs.topic_partition, runs.consumergroup, runs.dag_id, runs.task_id,
       eval_ts, runs.per_second AS runs_per_second,
       busy.per_second / nullif(runs.per_second, 0) AS mean_seconds
FROM minute_readings AS runs JOIN minute_readings AS busy USING (target, eval_ts)
WHERE runs.metric = 'airflow_task_duration_seconds_count' AND runs.per_second IS NOT NULL
  AND busy.metric = 'airflow_task_duration_seconds_sum' AND busy.per_second IS NOT NULL
