WITH all_moves AS (
    SELECT path AS from_path, lead(path) OVER (PARTITION BY click_id ORDER BY event_ts, event_id) AS to_path
    FROM placed_views
    UNION ALL SELECT NULL, first(path ORDER BY event_ts, event_id) FROM placed_views GROUP BY click_id
)
SELECT from_path, to_path, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM all_moves GROUP BY 1, 2
