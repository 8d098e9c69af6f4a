SELECT instance_name, kind, metric, dag_id, task_id, date_trunc('minute', received_ts) AS minute_start,
       count(*) AS lines,
       CASE kind WHEN 'counter' THEN sum(metric_value) WHEN 'timer' THEN avg(metric_value)
                 ELSE last(metric_value ORDER BY received_ts, metric_value) END AS value,
       max(metric_value) AS greatest
FROM (SELECT DISTINCT * FROM statsd_metrics)
WHERE kind <> 'invalid'
GROUP BY 1, 2, 3, 4, 5, 6
