WITH paused AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY click_id ORDER BY event_ts)
                  AS pause
    FROM (SELECT DISTINCT event_id, click_id, event_ts FROM browser_versions
          WHERE click_id IS NOT NULL AND event_ts IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY click_id ORDER BY event_ts) AS session
    FROM paused
)
SELECT click_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS activities
FROM numbered GROUP BY click_id, session
