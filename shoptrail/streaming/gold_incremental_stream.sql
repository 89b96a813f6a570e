SELECT category, sum(event_count)::BIGINT AS total_events, count(*) AS silver_rows,
    max(time_window.end_time) AS latest_window_end
FROM silver_windows
GROUP BY category
