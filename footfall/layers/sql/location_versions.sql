SELECT event_id,
       coalesce(texts['page_url'], '') AS page_url,
       coalesce(texts['page_url_path'], '') AS page_url_path,
       coalesce(texts['referer_url'], '') AS referer_url,
       coalesce(texts['referer_medium'], '') AS referer_medium,
       coalesce(texts['utm_medium'], '') AS utm_medium,
       coalesce(texts['utm_source'], '') AS utm_source,
       coalesce(texts['utm_content'], '') AS utm_content,
       coalesce(texts['utm_campaign'], '') AS utm_campaign,
       ingest_ts::TIMESTAMP AS src_ingest_ts, raw AS src_raw, parse_errors, age
FROM typed_messages
WHERE table_name = 'location_raw' AND business_key IS NOT NULL
