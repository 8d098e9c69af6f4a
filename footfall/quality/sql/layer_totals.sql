SELECT layer, count(*) AS objects, sum(check_value)::BIGINT AS total_rows
FROM quality_summary WHERE check_name = 'total_rows' GROUP BY ALL
