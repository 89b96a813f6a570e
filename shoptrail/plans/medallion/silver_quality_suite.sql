WITH checks (expectation, observed, success) AS (
    SELECT 'row_count_min', count(*), count(*) >= 1 FROM silver_windows
    UNION ALL
    SELECT 'category_not_null', count(*), count(*) = 0 FROM silver_windows WHERE category IS NULL
    UNION ALL
    SELECT 'window_not_null', count(*), count(*) = 0 FROM silver_windows WHERE time_window IS NULL
    UNION ALL
    SELECT 'event_count_min', count(*), count(*) = 0 FROM silver_windows WHERE event_count < 0
)
SELECT *, bool_and(success) OVER () AS suite_passed FROM checks
