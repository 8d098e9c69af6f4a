SELECT click_id, geo_latitude, geo_longitude,
       coalesce(texts['geo_country'], '') AS geo_country,
       coalesce(texts['geo_timezone'], '') AS geo_timezone,
       coalesce(texts['geo_region_name'], '') AS geo_region_name,
       coalesce(texts['ip_address'], '') AS ip_address,
       ingest_ts::TIMESTAMP AS src_ingest_ts, raw AS src_raw, parse_errors, age
FROM typed_messages
WHERE table_name = 'geo_raw' AND business_key IS NOT NULL
