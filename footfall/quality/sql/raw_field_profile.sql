WITH totals AS (
    SELECT table_name, count(object) AS readable, count(*) - count(object) AS unreadable
    FROM all_messages GROUP BY ALL
), entries AS (
    SELECT table_name, entry.key AS field_name, entry.type, entry.value::VARCHAR AS written
    FROM all_messages, json_each(object) AS entry
)
SELECT table_name, field_name, count(*) FILTER (type = 'VARCHAR' AND written <> '""') AS texts,
       count(*) FILTER (written = '""') AS empty_texts, count(*) FILTER (type = 'NULL') AS json_nulls,
       count(*) FILTER (type NOT IN ('VARCHAR', 'NULL')) AS other_types,
       min(readable) - count(*) AS absent, min(unreadable) AS unreadable
FROM entries JOIN totals USING (table_name)
GROUP BY ALL
