-- Level and rate of every series at every check, for each step in use and both windows.
WITH grids AS (
    SELECT 60 AS step, 60 AS window_seconds
    UNION SELECT 60, 300
    UNION SELECT interval_seconds, 300 FROM alert_rules WHERE interval_seconds > 0
), near AS (
    SELECT *, step * unnest(range(micros // 1000000 // step - 1, (micros // 1000000 + 300) // step + 2))
                  AS checked
    FROM usable_samples, grids
), seen AS (
    SELECT *, lag(sample_value) OVER (PARTITION BY metric, target, step, window_seconds, checked
                                      ORDER BY micros) AS before
    FROM near
    WHERE micros <= checked * 1000000 AND micros > (checked - window_seconds) * 1000000
)
SELECT metric, instance_name, topic, topic_partition, consumergroup, dag_id, task_id, window_seconds,
       make_timestamp(checked * 1000000) AS eval_ts,
       sum(if(sample_value < before, sample_value, sample_value - before) ORDER BY micros)
           / ((max(micros) - min(micros)) / 1e6) AS per_second,
       arg_max(sample_value, micros) AS level, target, step, checked
FROM seen
GROUP BY ALL
