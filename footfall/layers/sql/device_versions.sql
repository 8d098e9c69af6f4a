SELECT click_id,
       coalesce(texts['os'], '') AS os,
       coalesce(texts['os_name'], '') AS os_name,
       coalesce(texts['os_timezone'], '') AS os_timezone,
       coalesce(texts['device_type'], '') AS device_type, device_is_mobile,
       coalesce(texts['user_custom_id'], '') AS user_custom_id, user_domain_id,
       ingest_ts::TIMESTAMP AS src_ingest_ts, raw AS src_raw, parse_errors, age
FROM typed_messages
WHERE table_name = 'device_raw' AND business_key IS NOT NULL
