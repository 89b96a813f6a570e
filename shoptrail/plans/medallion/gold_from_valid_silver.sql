WITH judged AS (
    SELECT *, (category IS NULL OR time_window IS NULL OR event_count < 0) IS TRUE AS rejected
    FROM silver_windows
)
SELECT category, count(*) FILTER (NOT rejected) AS kept_rows,
    count(*) FILTER (rejected) AS rejected_rows,
    (sum(event_count) FILTER (NOT rejected))::BIGINT AS total_events
FROM judged
GROUP BY category
