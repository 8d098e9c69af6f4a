-- The percentage is worked out in whole hundredths, with an exact half going to the even one.
WITH counted AS (
    SELECT typed_name AS table_name, typed_rows AS total_rows, marked_rows AS rows_with_errors
    FROM table_counts
    UNION ALL SELECT typed_name || '_errors', quarantined_rows, quarantined_rows FROM table_counts
), divided AS (
    SELECT *, 10000 * rows_with_errors // nullif(total_rows, 0) AS whole,
           10000 * rows_with_errors - whole * total_rows AS rest
    FROM counted
)
SELECT * EXCLUDE (whole, rest),
       coalesce((whole + (2 * rest + whole % 2 > total_rows)::INT) / 100, 0) AS error_pct
FROM divided
