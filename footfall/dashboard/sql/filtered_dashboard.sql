WITH week AS (
    SELECT * FROM enriched_events WHERE event_date BETWEEN DATE '2025-02-24' AND DATE '2025-03-02'
), chosen AS (
    SELECT * FROM week
    WHERE geo_country IN ('US', 'DE', 'IN', 'BR') AND device_type IN ('Mobile', 'Computer')
      AND browser_name IN ('Lumora', 'Quillet')
)
SELECT 'kpi' AS chart, 'total_events' AS label, count(*)::DOUBLE AS amount FROM chosen
UNION ALL SELECT 'kpi', 'unique_users', count(DISTINCT user_domain_id) FROM chosen
UNION ALL SELECT 'kpi', 'events_per_visit', count(*) / nullif(count(DISTINCT click_id), 0) FROM chosen
UNION ALL SELECT 'kpi', 'conversion', coalesce(count(*) FILTER (page_url_path = '/confirmation')
                                      / nullif(count(*) FILTER (page_url_path = '/home'), 0), 0) FROM chosen
UNION ALL SELECT 'device', device_type, count(*) FROM chosen GROUP BY device_type
UNION ALL SELECT 'country', geo_country, count(*) FROM chosen GROUP BY geo_country
UNION ALL (SELECT 'funnel', page_url_path, count(*) FROM week WHERE event_type = 'pageview'
           GROUP BY page_url_path ORDER BY 3 DESC, 2 LIMIT 20)
UNION ALL SELECT 'layers', * FROM rows_by_layer
