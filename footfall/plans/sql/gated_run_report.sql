WITH planned AS (
    SELECT 1 AS step_no, 'check_stg' AS step_name, sum(raw_rows) AS measure, measure = 0 AS fails
    FROM table_counts
    UNION ALL SELECT 2, 'load_ods', sum(typed_rows), false FROM table_counts
    UNION ALL SELECT 3, 'check_ods_quality', sum(quarantined_rows), false FROM table_counts
    UNION ALL SELECT 4, 'load_dds', count(*) + (SELECT count(*) FROM shop_visits), false FROM shop_events
    UNION ALL SELECT 5, 'check_dds_integrity', count(*), count(*) > 0 FROM orphan_events
    UNION ALL SELECT 6, 'load_dm_summary', count(*), false FROM quality_summary
    UNION ALL SELECT 7, 'validate_dm_summary', count(*), count(*) = 0 FROM quality_summary
)
SELECT step_no, step_name, CASE WHEN skipped THEN 'skipped' WHEN fails THEN 'failed' ELSE 'success' END AS status,
       if(skipped, NULL, measure)::BIGINT AS measure
FROM (SELECT *, step_no > min(step_no) FILTER (fails) OVER () AS skipped FROM planned)
