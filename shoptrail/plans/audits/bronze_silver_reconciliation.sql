WITH bronze AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS start_time, category, count(*) AS events
    FROM bronze_events
    GROUP BY ALL
),
silver AS (
    SELECT time_window.start_time, category, sum(coalesce(event_count, 0))::BIGINT AS events
    FROM silver_windows
    GROUP BY ALL
),
shared_dates AS (
    SELECT timezone('UTC', start_time)::DATE FROM bronze
    INTERSECT SELECT timezone('UTC', start_time)::DATE FROM silver
)
SELECT coalesce(b.start_time, s.start_time) AS window_start, coalesce(b.category, s.category) AS category,
    coalesce(b.events, 0) AS bronze_count, coalesce(s.events, 0) AS silver_count,
    silver_count - bronze_count AS difference,
    CASE WHEN s.events IS NULL THEN 'bronze_only' WHEN b.events IS NULL THEN 'silver_only'
        WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM bronze b
FULL JOIN silver s ON b.start_time = s.start_time AND b.category IS NOT DISTINCT FROM s.category
WHERE timezone('UTC', window_start)::DATE IN (FROM shared_dates)
