WITH periods AS (
    SELECT grain, time_bucket(length, time_window.start_time) AS period_start,
        category, event_count, avg_price
    FROM silver_windows,
        (VALUES ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 24 HOUR), ('total', NULL)) g(grain, length)
    WHERE time_window.start_time IS NOT NULL AND event_count > 0
)
SELECT grain, period_start, grouping(category) = 1 AS all_categories, category,
    sum(event_count)::BIGINT AS total_events,
    sum(avg_price * event_count) / sum(event_count) FILTER (avg_price IS NOT NULL) AS weighted_price
FROM periods
GROUP BY grain, period_start, ROLLUP (category)
