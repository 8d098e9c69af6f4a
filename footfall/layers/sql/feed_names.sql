SELECT name || '_events' AS kafka_topic, name || '_raw' AS table_name, typed_name
FROM (VALUES ('browser', 'browser_event'), ('location', 'location_event'),
             ('device', 'device_by_click'), ('geo', 'geo_by_click')) AS feeds(name, typed_name)
