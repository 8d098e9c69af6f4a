WITH named AS (
    SELECT * FROM typed_messages JOIN feed_names USING (table_name)
), dated AS (
    SELECT 'stg' AS layer, table_name, ingest_ts::DATE AS day FROM named
    UNION ALL SELECT 'ods', typed_name || '_errors', ingest_ts::DATE FROM named WHERE parse_errors <> []
    UNION ALL SELECT 'ods', typed_name, ingest_ts::DATE FROM named
              WHERE age = 1 AND business_key IS NOT NULL AND table_name <> 'browser_raw'
    UNION ALL SELECT 'ods', 'browser_event', event_date FROM typed_browser_events
    UNION ALL SELECT 'dds', 'event', event_date FROM shop_events
    UNION ALL SELECT 'dds', 'click', dds_update_ts::DATE FROM shop_visits
)
SELECT layer, table_name, strftime(day, '%Y%m')::INT AS month_id, count(*) AS row_count
FROM dated GROUP BY ALL
