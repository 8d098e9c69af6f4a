SELECT event_date, error_code, count(*) AS rows_cnt
FROM (SELECT event_date, unnest(parse_errors) AS error_code FROM enriched_events) GROUP BY ALL
