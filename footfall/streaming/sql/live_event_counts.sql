SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, event_type
      FROM typed_browser_events WHERE event_ts IS NOT NULL)
GROUP BY window_start
