SELECT row_number() OVER (ORDER BY pageviews DESC, page_url_path)::INT AS step_no, *,
       100 * pageviews / max(pageviews) OVER () AS pct_of_first
FROM (SELECT page_url_path, sum(pageviews)::BIGINT AS pageviews FROM daily_pages GROUP BY ALL)
QUALIFY step_no <= 20
