SELECT event_id, event_ts, event_type, click_id, page_url_path, utm_source, utm_medium, utm_campaign,
       browser_name, user_domain_id, device_type, geo_country, parse_errors
FROM enriched_events
