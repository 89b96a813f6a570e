SELECT category, sum(event_count)::BIGINT AS total_events,
    bool_and(category IS NOT NULL) OVER () AS gate_passed
FROM silver_windows
GROUP BY category
