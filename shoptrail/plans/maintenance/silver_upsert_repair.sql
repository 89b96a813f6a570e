WITH recount AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end,
        category, count(*) AS event_count, avg(price) AS avg_price
    FROM bronze_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
stored AS (
    SELECT time_window.start_time, time_window.end_time, category, event_count, avg_price
    FROM silver_windows
)
SELECT *, if(
    EXISTS (
        FROM stored s WHERE s.start_time = r.window_start AND s.category IS NOT DISTINCT FROM r.category
    ), 'replaced', 'inserted'
) AS action
FROM recount r
UNION ALL
SELECT *, 'kept'
FROM stored s
ANTI JOIN recount r ON s.start_time = r.window_start AND s.category IS NOT DISTINCT FROM r.category
