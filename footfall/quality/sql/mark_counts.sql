SELECT typed_name AS table_name, mark, count(*) AS row_count
FROM (SELECT table_name, unnest(parse_errors) AS mark
      FROM typed_messages WHERE age = 1 AND business_key IS NOT NULL)
JOIN feed_names USING (table_name)
GROUP BY typed_name, mark
