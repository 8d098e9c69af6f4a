SELECT click_id, bool_or(table_name = 'device_raw') AS has_device, bool_or(table_name = 'geo_raw') AS has_geo,
       count(*) FILTER (table_name = 'browser_raw') AS events
FROM typed_messages
WHERE age = 1 AND business_key IS NOT NULL AND click_id IS NOT NULL AND table_name <> 'location_raw'
GROUP BY ALL
