WITH arrivals AS (
    SELECT category, event_count, time_window.end_time + INTERVAL 10 MINUTE AS written_at,
        time_bucket(INTERVAL 1 HOUR, written_at) AS hour_start,
        if(hour_start = written_at, hour_start, hour_start + INTERVAL 1 HOUR) AS run_time
    FROM silver_windows
    WHERE time_window.end_time IS NOT NULL AND event_count IS NOT NULL
)
SELECT run_time, category, sum(event_count)::BIGINT AS new_events,
    sum(sum(event_count)) OVER (PARTITION BY category ORDER BY run_time)::BIGINT AS total_events
FROM arrivals
GROUP BY run_time, category
