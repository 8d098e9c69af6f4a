SELECT event_date, utm_source, utm_medium, utm_campaign, count(*) AS clicks,
       count(DISTINCT user_domain_id) AS uniq_users, count(DISTINCT click_id) AS uniq_sessions,
       count(*) FILTER (event_type = 'pageview') AS pageviews,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts
FROM enriched_events WHERE NOT list_contains(parse_errors, 'location_not_found') GROUP BY ALL
