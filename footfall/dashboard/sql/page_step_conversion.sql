-- The percentage is worked out in whole hundredths, with an exact half going to the even one.
WITH steps AS (
    SELECT *, lag(uniq_clicks) OVER (ORDER BY pageviews DESC, event_date, page_url_path) AS above
    FROM daily_pages
), divided AS (
    SELECT *, 10000 * uniq_clicks // nullif(above, 0) AS whole, 10000 * uniq_clicks - whole * above AS rest
    FROM steps
)
SELECT * EXCLUDE (above, whole, rest), (whole + (2 * rest + whole % 2 > above)::INT) / 100 AS conversion_pct
FROM divided
