WITH events AS (
    SELECT category, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 15 MINUTE <= max(event_time) OVER () AS closed
    FROM decoded_records
)
SELECT category, count(*) AS bronze_rows,
    count(*) FILTER (window_start IS NULL) AS undated_rows,
    count(*) FILTER (NOT closed) AS open_rows,
    count(DISTINCT window_start) FILTER (closed) AS silver_rows,
    count(*) FILTER (closed) AS silver_events
FROM events
GROUP BY category
