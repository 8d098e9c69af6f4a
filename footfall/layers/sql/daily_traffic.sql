SELECT event_date, geo_country, device_type, browser_name, utm_source, utm_medium, count(*) AS events,
       count(DISTINCT click_id) AS uniq_clicks, count(DISTINCT user_domain_id) AS uniq_users
FROM enriched_events WHERE event_ts IS NOT NULL GROUP BY ALL
