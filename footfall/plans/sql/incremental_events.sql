SELECT shop_events.* REPLACE (loaded AS dds_update_ts, coalesce(event_ts, loaded)::DATE AS event_date)
FROM shop_events JOIN last_loads ON business_key = event_id AND is_event
