SELECT count(*) AS visits, count(*) FILTER (events = 1) AS bounced_visits,
       count(*) FILTER (confirmed) AS converted_visits, bounced_visits / nullif(visits, 0) AS bounce_rate,
       converted_visits / nullif(visits, 0) AS visit_conversion
FROM (SELECT count(*) AS events, bool_or(page_url_path = '/confirmation') AS confirmed
      FROM shop_events WHERE click_id IS NOT NULL GROUP BY click_id)
