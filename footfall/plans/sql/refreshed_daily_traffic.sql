WITH early AS (
    SELECT * FROM typed_messages
    WHERE business_key IS NOT NULL AND ingest_ts::TIMESTAMP < TIMESTAMP '2025-03-01'
    QUALIFY age = min(age) OVER (PARTITION BY table_name, business_key)
), first_version AS (
    SELECT browser.event_ts::DATE AS day,
           to_json([if(geo.raw IS NULL, NULL, coalesce(geo.texts['geo_country'], '')),
                    if(device.raw IS NULL, NULL, coalesce(device.texts['device_type'], '')),
                    coalesce(browser.texts['browser_name'], ''),
                    if(page.raw IS NULL, NULL, coalesce(page.texts['utm_source'], '')),
                    if(page.raw IS NULL, NULL, coalesce(page.texts['utm_medium'], ''))]) AS labels,
           count(*) AS events_before
    FROM early AS browser
    LEFT JOIN early AS page ON page.table_name = 'location_raw' AND page.event_id = browser.event_id
    LEFT JOIN early AS device ON device.table_name = 'device_raw' AND device.click_id = browser.click_id
    LEFT JOIN early AS geo ON geo.table_name = 'geo_raw' AND geo.click_id = browser.click_id
    WHERE browser.table_name = 'browser_raw'
    GROUP BY ALL
)
SELECT daily_traffic.*, events_before
FROM daily_traffic
LEFT JOIN first_version
  ON day = event_date AND labels = to_json([geo_country, device_type, browser_name, utm_source, utm_medium])
