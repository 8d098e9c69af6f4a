SELECT click_id, event_ts, event_id, page_url_path AS path
FROM shop_events
WHERE event_type = 'pageview' AND click_id IS NOT NULL AND event_ts IS NOT NULL AND page_url_path <> ''
