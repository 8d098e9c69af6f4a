-- arg_min passes over rows in which its first argument is null.
SELECT shop_events.* REPLACE (known_ts AS event_ts, coalesce(known_ts::DATE, DATE '2025-03-12') AS event_date,
                         known_visit AS click_id)
FROM shop_events
JOIN (SELECT event_id, arg_min(event_ts, age) AS known_ts, arg_min(click_id, age) AS known_visit
      FROM browser_versions GROUP BY ALL) USING (event_id)
