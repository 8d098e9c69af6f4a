SELECT '1 · stg' AS layer_label, count(*) AS row_count FROM browser_raw
UNION ALL SELECT '2 · ods', count(*) FROM typed_browser_events
UNION ALL SELECT '3 · dds', count(*) FROM shop_events
UNION ALL SELECT '4 · dm', count(*) FROM enriched_events
