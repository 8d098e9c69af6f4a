WITH seen AS (
    SELECT user_domain_id, event_type, date_trunc('week', event_ts)::DATE AS week,
           min(week) OVER (PARTITION BY user_domain_id) AS cohort_week
    FROM enriched_events
    WHERE user_domain_id IS NOT NULL AND event_ts IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_domain_id) AS cohort_users FROM seen GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, cohort_users,
       count(DISTINCT user_domain_id) AS active_users,
       count(DISTINCT user_domain_id) FILTER (event_type = 'purchase') AS buyers,
       active_users / cohort_users AS retention
FROM seen JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
