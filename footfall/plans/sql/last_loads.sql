-- The last of the three loads that saw a message of each key.
SELECT business_key, table_name IN ('browser_raw', 'location_raw') AS is_event,
       CASE WHEN max(ingest_ts)::TIMESTAMP < TIMESTAMP '2025-02-20' THEN TIMESTAMP '2025-02-20'
            WHEN max(ingest_ts)::TIMESTAMP < TIMESTAMP '2025-03-01' THEN TIMESTAMP '2025-03-01'
            ELSE TIMESTAMP '2025-03-12' END AS loaded
FROM typed_messages
GROUP BY 1, 2
