SELECT DATE '2025-03-12' AS check_date, * FROM (
    SELECT 'stg' AS layer, table_name, 'total_rows' AS check_name, raw_rows AS check_value FROM table_counts
    UNION ALL SELECT 'ods', typed_name, 'total_rows', typed_rows FROM table_counts
    UNION ALL SELECT 'ods', typed_name, 'rows_with_errors', marked_rows FROM table_counts
    UNION ALL SELECT 'ods', typed_name || '_errors', 'total_rows', quarantined_rows FROM table_counts
    UNION ALL SELECT 'dds', 'event', 'total_rows', count(*) FROM shop_events
    UNION ALL SELECT 'dds', 'click', 'total_rows', count(*) FROM shop_visits
    UNION ALL SELECT 'dds', 'event_without_click', 'orphan_events', count(*) FROM orphan_events
    UNION ALL SELECT 'dm', 'v_events_enriched', 'total_rows', count(*) FROM enriched_events
)
