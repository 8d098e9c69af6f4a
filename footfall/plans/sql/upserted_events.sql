-- An event takes the newest location that came in the same load as its newest browser message.
WITH browser AS (
    SELECT *, if(src_ingest_ts < TIMESTAMP '2025-03-01', DATE '2025-03-01', DATE '2025-03-12') AS loaded
    FROM typed_browser_events
), location AS (
    SELECT *, if(src_ingest_ts < TIMESTAMP '2025-03-01', DATE '2025-03-01', DATE '2025-03-12') AS loaded
    FROM location_versions
    QUALIFY age = min(age) OVER (PARTITION BY event_id, loaded)
)
SELECT event_id, event_ts, coalesce(event_ts::DATE, loaded) AS event_date, event_type, click_id,
       location.* EXCLUDE (event_id, src_ingest_ts, src_raw, parse_errors, age, loaded),
       browser_name, browser_user_agent, browser_language, loaded::TIMESTAMP AS dds_update_ts,
       browser.parse_errors || if(page_url IS NULL, ['location_not_found'], []) AS ods_parse_errors
FROM browser LEFT JOIN location USING (event_id, loaded)
