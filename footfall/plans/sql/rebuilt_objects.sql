SELECT layer, table_name, check_value AS row_count
FROM quality_summary WHERE check_name = 'total_rows' AND layer <> 'stg'
UNION ALL SELECT 'dm', 'dq_summary', count(*) FROM quality_summary
UNION ALL SELECT 'dm', 'v_daily_traffic', count(*) FROM daily_traffic
UNION ALL SELECT 'dm', 'v_top_pages_daily', count(*) FROM daily_pages
UNION ALL SELECT 'dm', 'v_dq_errors_daily', count(*) FROM daily_marks
UNION ALL SELECT 'dm', 'v_session_overview', count(*) FROM visit_days
UNION ALL SELECT 'dm', 'v_utm_effectiveness', count(*) FROM daily_campaigns
