SELECT 'total' AS measure, 'events' AS label, count(*) AS amount FROM enriched_events
UNION ALL SELECT 'distinct', 'click_id', count(DISTINCT click_id) FROM enriched_events
UNION ALL SELECT 'distinct', 'user_domain_id', count(DISTINCT user_domain_id) FROM enriched_events
UNION ALL SELECT 'distinct', 'geo_country', count(DISTINCT geo_country) FROM enriched_events
UNION ALL SELECT 'distinct', 'device_type', count(DISTINCT device_type) FROM enriched_events
UNION ALL SELECT 'distinct', 'utm_source', count(DISTINCT utm_source) FROM enriched_events
UNION ALL SELECT 'distinct', 'utm_medium', count(DISTINCT utm_medium) FROM enriched_events
UNION ALL SELECT 'event_type', event_type, count(*) FROM enriched_events GROUP BY event_type
UNION ALL SELECT 'page_url_path', page_url_path, count(*) FROM enriched_events GROUP BY page_url_path
