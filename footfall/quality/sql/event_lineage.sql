WITH traced AS (
    SELECT min(event_id) AS event_id FROM enriched_events GROUP BY parse_errors
    UNION SELECT min(event_id) FROM orphan_events HAVING count(*) > 0
    UNION SELECT 'aaaaaaaa-aaaa-aaaa-aaaa-aaaaaaaaaaaa'
), asked AS (
    SELECT event_id, unnest(['ods.browser_event', 'ods.location_event', 'dds.event']) AS table_name,
           event_id AS lookup_key
    FROM traced
    UNION ALL
    SELECT event_id, unnest(['ods.device_by_click', 'ods.geo_by_click', 'dds.click']), click_id
    FROM traced LEFT JOIN shop_events USING (event_id)
), stored (table_name, lookup_key, version_ts, marks, src_raw) AS (
    SELECT 'ods.' || typed_name, business_key, ingest_ts::TIMESTAMP, parse_errors, raw
    FROM typed_messages JOIN feed_names USING (table_name) WHERE age = 1
    UNION ALL SELECT 'dds.event', event_id, dds_update_ts, ods_parse_errors, NULL FROM shop_events
    UNION ALL SELECT 'dds.click', click_id, dds_update_ts, ods_parse_errors, NULL FROM shop_visits
)
SELECT event_id, table_name, lookup_key, version_ts IS NOT NULL AS found, version_ts, marks, src_raw
FROM asked LEFT JOIN stored USING (table_name, lookup_key)
