SELECT * EXCLUDE (tags), coalesce(tags[1], '') AS utm_source_last, coalesce(tags[2], '') AS utm_medium_last
FROM (
    SELECT event_date, user_domain_id, click_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
           (floor(epoch(session_end) / 60) - floor(epoch(session_start) / 60))::BIGINT
               AS session_duration_min,
           count(*) AS events_count, list_sort(list_distinct(list(page_url_path))) AS pages_visited,
           list_sort(list_distinct(list(geo_country))) AS countries,
           list_sort(list_distinct(list(device_type))) AS devices,
           last([utm_source, utm_medium] ORDER BY event_ts NULLS FIRST, utm_source, utm_medium)
               FILTER (utm_source IS NOT NULL) AS tags
    FROM enriched_events WHERE user_domain_id IS NOT NULL GROUP BY 1, 2, 3
)
