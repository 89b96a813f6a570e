WITH hours AS (
    SELECT category, time_bucket(INTERVAL 1 HOUR, time_window.start_time) AS hour_start,
        sum(event_count)::BIGINT AS events
    FROM silver_windows
    WHERE category IS NOT NULL AND time_window.start_time IS NOT NULL AND event_count >= 0
    GROUP BY ALL
),
baselines AS (
    SELECT h.category, h.hour_start, h.events, avg(coalesce(earlier.events, 0)) AS baseline_mean,
        stddev_samp(coalesce(earlier.events, 0)) AS baseline_sd
    FROM (SELECT *, unnest(range(1, 15)) AS days_back FROM hours) h
    LEFT JOIN hours earlier
        ON earlier.category = h.category AND earlier.hour_start = h.hour_start - to_hours(24 * days_back)
    WHERE h.hour_start >= (SELECT min(hour_start) + to_hours(24 * 14) FROM hours)
    GROUP BY ALL
)
SELECT *, (events - baseline_mean) / baseline_sd AS z_score
FROM baselines
WHERE baseline_sd > 0 AND abs(round(z_score, 6)) > 3
