-- The sizes of each feed's raw, typed and quarantine table.
SELECT table_name, typed_name, count(raw) AS raw_rows, count(business_key) AS keyed_rows,
       count(business_key) FILTER (age = 1) AS typed_rows,
       count(business_key) FILTER (age = 1 AND parse_errors <> []) AS marked_rows,
       count(*) FILTER (parse_errors <> []) AS quarantined_rows,
       coalesce(max(age) FILTER (business_key IS NOT NULL), 0) AS most_versions,
       max(kafka_ts) AS newest_raw, max(ingest_ts) FILTER (business_key IS NOT NULL) AS newest_typed
FROM feed_names LEFT JOIN typed_messages USING (table_name)
GROUP BY ALL
