WITH figures (dataset, event_date, row_count, amount) AS (
    SELECT 'v_events_enriched', event_date, count(*), count(DISTINCT user_domain_id) FROM enriched_events GROUP BY ALL
    UNION ALL SELECT 'v_daily_traffic', event_date, count(*), sum(uniq_clicks) FROM daily_traffic GROUP BY ALL
    UNION ALL SELECT 'v_top_pages_daily', event_date, count(*), sum(pageviews) FROM daily_pages GROUP BY ALL
    UNION ALL SELECT 'v_dq_errors_daily', event_date, count(*), sum(rows_cnt) FROM daily_marks GROUP BY ALL
    UNION ALL SELECT 'v_session_overview', event_date, count(*), sum(events_count) FROM visit_days GROUP BY ALL
    UNION ALL SELECT 'v_utm_effectiveness', event_date, count(*), sum(uniq_users) FROM daily_campaigns GROUP BY ALL
)
SELECT dataset, event_date::VARCHAR AS label, row_count, amount::BIGINT AS amount
FROM figures
WHERE event_date BETWEEN '2025-03-01' AND '2025-03-07'
UNION ALL SELECT 'dq_summary', layer_label, 1, row_count FROM rows_by_layer
