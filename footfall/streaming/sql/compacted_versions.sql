SELECT typed_name AS table_name, business_key, ingest_ts AS src_ingest_ts, raw AS src_raw, parse_errors,
       count(*) FILTER (ingest_ts::TIMESTAMP >= TIMESTAMP '2025-03-01') OVER versions
           + (min(ingest_ts::TIMESTAMP) OVER versions < TIMESTAMP '2025-03-01')::INTEGER AS versions_before
FROM typed_messages JOIN feed_names USING (table_name)
WHERE business_key IS NOT NULL
WINDOW versions AS (PARTITION BY typed_name, business_key)
QUALIFY age = 1
