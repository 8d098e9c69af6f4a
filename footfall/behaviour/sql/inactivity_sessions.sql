WITH paused AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY user_domain_id ORDER BY event_ts)
                  AS pause
    FROM enriched_events WHERE user_domain_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000000)
                  OVER (PARTITION BY user_domain_id ORDER BY event_ts) AS session_no
    FROM paused
)
SELECT user_domain_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS events, count(DISTINCT click_id) AS visits
FROM numbered GROUP BY ALL
