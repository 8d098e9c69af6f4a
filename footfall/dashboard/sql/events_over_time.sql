SELECT grain, time_bucket(width, event_ts) AS bucket_start, count(*) AS events
FROM shop_events, (VALUES ('PT5M', INTERVAL 5 MINUTE), ('PT1H', INTERVAL 1 HOUR)) AS grains(grain, width)
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY grain ORDER BY count(*) DESC, bucket_start) <= 10000
