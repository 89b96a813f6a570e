WITH gold AS (SELECT DISTINCT category FROM silver_windows),
checks (expectation, observed, success) AS (
    SELECT 'not_empty', count(*), count(*) >= 1 FROM gold
    UNION ALL SELECT 'category_not_null', count(*), count(*) = 0 FROM gold WHERE category IS NULL
)
SELECT *, bool_and(success) OVER () AS gate_passed FROM checks
