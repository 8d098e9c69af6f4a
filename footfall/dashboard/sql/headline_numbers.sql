SELECT count(*) AS total_events, count(DISTINCT user_domain_id) AS unique_users,
       count(DISTINCT click_id) AS unique_sessions,
       total_events / nullif(unique_sessions, 0) AS events_per_visit,
       coalesce(count(*) FILTER (page_url_path = '/confirmation')
                / nullif(count(*) FILTER (page_url_path = '/home'), 0), 0) AS conversion
FROM enriched_events
