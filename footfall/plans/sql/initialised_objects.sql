SELECT 'stg' AS layer, table_name AS object_name, 'table' AS kind, raw_rows AS row_count FROM table_counts
UNION ALL SELECT 'ods', unnest([typed_name, typed_name || '_errors']), 'table', 0 FROM feed_names
UNION ALL SELECT 'dds', unnest(['click', 'event']), 'table', 0
UNION ALL SELECT 'dm', unnest(['v_events_enriched', 'v_daily_traffic', 'v_top_pages_daily',
                               'v_dq_errors_daily', 'v_session_overview', 'v_utm_effectiveness']), 'view', 0
