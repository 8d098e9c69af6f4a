-- Every raw row with its non-text fields, its marks, and its age among the versions of its key.
WITH parsed AS (
    SELECT all_messages.*, event_ts,
           [CASE WHEN regexp_full_match(id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
                 THEN lower(id) END
            FOR id IN [texts['event_id'], texts['click_id'], texts['user_domain_id']]] AS ids,
           [CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN try_cast(number AS DOUBLE) END
            FOR number IN [texts['geo_latitude'], texts['geo_longitude']]] AS degrees,
           json_extract(object, '/device_is_mobile')::VARCHAR AS flag
    FROM all_messages LEFT JOIN timestamp_texts ON ts_text = texts['event_timestamp']
), named AS (
    SELECT *, ids[1] AS event_id, ids[2] AS click_id, ids[3] AS user_domain_id,
           degrees[1] AS geo_latitude, degrees[2] AS geo_longitude,
           CASE WHEN flag IN ('true', 'false') THEN (flag = 'true')::SMALLINT
                WHEN regexp_full_match(flag, '"?\d+"?') THEN try_cast(trim(flag, '"') AS UTINYINT)
           END AS device_is_mobile,
           if(table_name IN ('browser_raw', 'location_raw'), ids[1], ids[2]) AS business_key
    FROM parsed
)
SELECT *,
       [mark FOR mark IN CASE table_name
           WHEN 'browser_raw' THEN [if(event_id IS NULL, 'bad_event_id', NULL),
                                    if(event_ts IS NULL, 'bad_event_timestamp', NULL),
                                    if(click_id IS NULL, 'bad_click_id', NULL)]
           WHEN 'location_raw' THEN [if(event_id IS NULL, 'bad_event_id', NULL)]
           WHEN 'device_raw' THEN [if(click_id IS NULL, 'bad_click_id', NULL),
                                   if(user_domain_id IS NULL, 'bad_user_domain_id', NULL)]
           ELSE [if(click_id IS NULL, 'bad_click_id', NULL),
                 if(geo_latitude IS NULL, 'bad_geo_latitude', NULL),
                 if(geo_longitude IS NULL, 'bad_geo_longitude', NULL)]
        END IF mark IS NOT NULL] AS parse_errors,
       row_number() OVER (PARTITION BY table_name, business_key
                          ORDER BY ingest_ts DESC, kafka_partition DESC, kafka_offset DESC, raw DESC) AS age
FROM named
