WITH watches AS (
    SELECT DISTINCT rule_name, metric, instance_name, topic, topic_partition, consumergroup, dag_id, task_id,
           make_timestamp(floor(newest / 1e6 / interval_seconds)::BIGINT * interval_seconds * 1000000)
               AS checked_at,
           target
    FROM alert_rules JOIN usable_samples USING (metric), (SELECT max(micros) AS newest FROM usable_samples)
    WHERE interval_seconds > 0
)
SELECT watches.* EXCLUDE (target),
       CASE WHEN latest.breach IS NULL THEN 'no_data' WHEN NOT latest.breach THEN 'normal'
            WHEN run.firing_at <= checked_at THEN 'firing' ELSE 'pending' END AS alert_state,
       run.pending_at,
       (SELECT count(*) FROM breach_runs AS past
        WHERE past.rule_name = watches.rule_name AND past.target = watches.target
          AND past.firing_at <= checked_at) AS times_fired
FROM watches
LEFT JOIN rule_checks AS latest
  ON latest.rule_name = watches.rule_name AND latest.target = watches.target AND latest.eval_ts = checked_at
LEFT JOIN breach_runs AS run
  ON run.rule_name = watches.rule_name AND run.target = watches.target
 AND checked_at BETWEEN run.pending_at AND run.last_breach_at
