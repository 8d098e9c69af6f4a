SELECT table_name, raw_rows AS stg_rows, keyed_rows, typed_rows AS distinct_keys, most_versions
FROM table_counts
