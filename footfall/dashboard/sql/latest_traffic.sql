SELECT row_number() OVER (ORDER BY event_date DESC, events DESC, geo_country, device_type, browser_name,
                                   utm_source, utm_medium)::INT AS place, *
FROM daily_traffic
QUALIFY place <= 10
