WITH split AS (
    SELECT *, regexp_extract(line_text, '^([^:|]+):([^|]*)\|(c|g|ms)(\|@(.*))?$',
                             ['name', 'number', 'type', 'sampled', 'rate']) AS part
    FROM statsd_lines
), numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN try_cast(text AS DOUBLE) END
               FOR text IN [part.number, if(part.sampled = '', '1', part.rate)]] AS read,
           CASE WHEN read[1] IS NOT NULL AND read[2] > 0 AND read[2] <= 1 THEN part.name END AS name
    FROM split
), mapped AS (
    SELECT *, CASE WHEN regexp_full_match(name, 'airflow\.dag(\.[^.]+){2}\.duration')
                   THEN 'airflow_task_duration_seconds'
                   WHEN regexp_full_match(name, 'airflow\.ti\.finish(\.[^.]+){2}\.failed')
                   THEN 'airflow_task_failures_total'
                   WHEN regexp_full_match(name, 'airflow\.ti\.finish(\.[^.]+){2}\.success')
                   THEN 'airflow_task_success_total' END AS task_metric
    FROM numbers
)
SELECT received_ts, instance_name, line_text,
       CASE WHEN name IS NULL THEN 'invalid' WHEN part.type = 'c' THEN 'counter'
            WHEN part.type = 'g' THEN 'gauge' ELSE 'timer' END AS kind,
       coalesce(task_metric, regexp_replace(name, '[^A-Za-z0-9]', '_', 'g')
                             || if(name = 'airflow.scheduler_heartbeat', '_total', '')) AS metric,
       CASE WHEN task_metric IS NOT NULL THEN string_split(name, '.')[-3] END AS dag_id,
       CASE WHEN task_metric IS NOT NULL THEN string_split(name, '.')[-2] END AS task_id,
       read[1] / CASE kind WHEN 'counter' THEN read[2] WHEN 'gauge' THEN 1 WHEN 'timer' THEN 1000 END
           AS metric_value
FROM mapped
