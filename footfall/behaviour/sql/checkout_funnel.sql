WITH first_step AS (
    SELECT *, min(event_ts) FILTER (path = '/home') OVER (PARTITION BY click_id) AS home FROM placed_views
), second_step AS (
    SELECT *, min(event_ts) FILTER (path LIKE '/product%' AND event_ts > home) OVER (PARTITION BY click_id)
                  AS product
    FROM first_step
), third_step AS (
    SELECT *, min(event_ts) FILTER (path = '/cart' AND event_ts > product) OVER (PARTITION BY click_id)
                  AS cart
    FROM second_step
), fourth_step AS (
    SELECT *, min(event_ts) FILTER (path = '/payment' AND event_ts > cart) OVER (PARTITION BY click_id)
                  AS payment
    FROM third_step
), steps AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS step_no,
           unnest(['/home', '/product', '/cart', '/payment', '/confirmation']) AS step_name,
           unnest([count(DISTINCT click_id) FILTER (home IS NOT NULL),
                   count(DISTINCT click_id) FILTER (product IS NOT NULL),
                   count(DISTINCT click_id) FILTER (cart IS NOT NULL),
                   count(DISTINCT click_id) FILTER (payment IS NOT NULL),
                   count(DISTINCT click_id) FILTER (path = '/confirmation' AND event_ts > payment)]) AS visits
    FROM fourth_step
)
SELECT *, visits / nullif(lag(visits) OVER (ORDER BY step_no), 0) AS share_of_previous,
       visits / nullif(first_value(visits) OVER (ORDER BY step_no), 0) AS share_of_first
FROM steps
