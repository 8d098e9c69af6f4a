SELECT 'stg' AS layer, table_name, raw_rows AS row_count, newest_raw AS newest_ts FROM table_counts
UNION ALL SELECT 'ods', typed_name, typed_rows, newest_typed FROM table_counts
