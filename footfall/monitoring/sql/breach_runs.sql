SELECT rule_name, metric, instance_name, topic, topic_partition, consumergroup, dag_id, task_id,
       min(eval_ts) AS pending_at, min(eval_ts) FILTER (checked - began >= hold_seconds) AS firing_at,
       max(eval_ts) AS last_breach_at, target, began
FROM (
    SELECT *, min(checked) OVER (PARTITION BY rule_name, target, run) AS began
    FROM (SELECT *, checked - step * row_number() OVER (PARTITION BY rule_name, target ORDER BY checked) AS run
          FROM rule_checks WHERE breach)
)
GROUP BY ALL
