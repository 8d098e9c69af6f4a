SELECT *, visits BETWEEN users AND events AS passed
FROM (SELECT event_date, count(DISTINCT user_domain_id) AS users, count(DISTINCT click_id) AS visits,
             count(*) AS events
      FROM enriched_events GROUP BY ROLLUP (event_date))
