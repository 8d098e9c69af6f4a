SELECT row_number() OVER (ORDER BY clicks DESC, event_date, utm_source, utm_medium, utm_campaign)::INT
           AS place, *
FROM daily_campaigns
QUALIFY place <= 10
