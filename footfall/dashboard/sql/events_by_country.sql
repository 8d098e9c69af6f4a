SELECT geo_country, count(*) AS events FROM enriched_events GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 500
