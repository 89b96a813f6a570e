WITH slots AS (
    SELECT category, list(event_count) AS counts
    FROM silver_windows
    WHERE time_window.start_time IS NOT NULL AND event_count IS NOT NULL
    GROUP BY category, time_window.start_time
)
SELECT category, count(*) AS slots, count(*) FILTER (len(counts) > 1) AS repeated_slots,
    count(*) FILTER (list_unique(counts) > 1) AS conflicting_slots,
    sum(list_sum(counts))::BIGINT AS total_events, sum(list_max(counts))::BIGINT AS single_events,
    total_events - single_events AS excess_events
FROM slots
GROUP BY category
