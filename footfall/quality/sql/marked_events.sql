SELECT 'ods.browser_event' AS table_name, count(*) FILTER (parse_errors <> []) AS errors, count(*) AS total
FROM typed_browser_events
UNION ALL SELECT 'dds.event', count(*) FILTER (ods_parse_errors <> []), count(*) FROM shop_events
