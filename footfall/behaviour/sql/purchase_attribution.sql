SELECT purchase.event_id, purchase.user_domain_id, purchase.event_ts,
       first(touch.utm_source ORDER BY touch.event_ts, touch.event_id) AS first_source,
       last(touch.utm_source ORDER BY touch.event_ts, touch.event_id) AS last_source,
       last(touch.utm_medium ORDER BY touch.event_ts, touch.event_id) AS last_medium,
       last(touch.utm_campaign ORDER BY touch.event_ts, touch.event_id) AS last_campaign,
       max(touch.event_ts) AS last_touch_ts
FROM enriched_events AS purchase
LEFT JOIN enriched_events AS touch
  ON touch.user_domain_id = purchase.user_domain_id AND touch.event_ts <= purchase.event_ts
 AND touch.utm_source <> ''
WHERE purchase.event_type = 'purchase'
GROUP BY ALL
