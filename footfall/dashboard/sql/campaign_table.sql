SELECT utm_source, utm_medium, utm_campaign, sum(clicks)::BIGINT AS clicks,
       sum(uniq_users)::BIGINT AS users, sum(uniq_sessions)::BIGINT AS sessions
FROM daily_campaigns GROUP BY ALL ORDER BY 4 DESC, 1, 2, 3 LIMIT 100
