SELECT event_id, event_ts, coalesce(event_ts, ingest_ts::TIMESTAMP)::DATE AS event_date,
       coalesce(texts['event_type'], '') AS event_type, click_id,
       coalesce(texts['browser_name'], '') AS browser_name,
       coalesce(texts['browser_user_agent'], '') AS browser_user_agent,
       coalesce(texts['browser_language'], '') AS browser_language,
       ingest_ts::TIMESTAMP AS src_ingest_ts, raw AS src_raw, parse_errors, age
FROM typed_messages
WHERE table_name = 'browser_raw' AND business_key IS NOT NULL
