SELECT event_id, click_id, device_type, geo_country
FROM enriched_events
WHERE event_id = (SELECT event_id FROM typed_browser_events
                  ORDER BY src_ingest_ts DESC, event_id DESC LIMIT 1)
