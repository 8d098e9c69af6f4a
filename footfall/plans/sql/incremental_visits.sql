SELECT shop_visits.* REPLACE (loaded AS dds_update_ts)
FROM shop_visits JOIN last_loads ON business_key = click_id AND NOT is_event
