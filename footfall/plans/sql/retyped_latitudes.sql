WITH replayed AS (
    SELECT click_id, age, geo_latitude AS latitude_before,
           CASE WHEN regexp_full_match(texts['geo_latitude'], '[+-]?\d+')
                THEN try_cast(texts['geo_latitude'] AS BIGINT) END AS whole_latitude,
           if(whole_latitude IS NULL, ['bad_geo_latitude'], [])
               || if(geo_longitude IS NULL, ['bad_geo_longitude'], []) AS marks
    FROM typed_messages WHERE table_name = 'geo_raw' AND click_id IS NOT NULL
)
SELECT click_id, latitude_before, whole_latitude AS geo_latitude, marks AS parse_errors,
       count(*) FILTER (marks <> []) OVER (PARTITION BY click_id) AS quarantined
FROM replayed
QUALIFY age = 1
