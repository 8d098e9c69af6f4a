SELECT event_date, page_url_path, count(*) AS pageviews, count(DISTINCT click_id) AS uniq_clicks
FROM shop_events WHERE event_type = 'pageview' GROUP BY ALL
