SELECT event_id, event_ts, coalesce(event_ts::DATE, DATE '2025-03-12') AS event_date, event_type, click_id,
       typed_locations.* EXCLUDE (event_id, src_ingest_ts, src_raw, parse_errors),
       browser_name, browser_user_agent, browser_language, TIMESTAMP '2025-03-12' AS dds_update_ts,
       typed_browser_events.parse_errors || if(page_url IS NULL, ['location_not_found'], [])
           AS ods_parse_errors
FROM typed_browser_events LEFT JOIN typed_locations USING (event_id)
