WITH watched AS (
    SELECT rule_name, instance_name, interval_seconds::BIGINT AS step, hold_seconds, no_data_state,
           min(micros) AS since
    FROM alert_rules JOIN usable_samples USING (metric)
    WHERE interval_seconds > 0 AND no_data_state <> 'OK'
    GROUP BY ALL
), due AS (
    SELECT *, step * unnest(range(since // 1000000 // step - 1, until // 1000000 // step + 2)) AS checked
    FROM watched, (SELECT max(micros) AS until FROM usable_samples)
), unanswered AS (
    SELECT *, checked - step * row_number() OVER (PARTITION BY rule_name, instance_name ORDER BY checked)
                  AS run
    FROM due ANTI JOIN rule_checks USING (rule_name, instance_name, checked)
    WHERE checked * 1000000 BETWEEN since AND until
)
SELECT rule_name, instance_name, make_timestamp(min(checked) * 1000000) AS first_check,
       make_timestamp(max(checked) * 1000000) AS last_check, count(*) AS checks,
       no_data_state AS alert_state, max(checked) - min(checked) >= hold_seconds AS held
FROM unanswered
GROUP BY rule_name, instance_name, run, no_data_state, hold_seconds
