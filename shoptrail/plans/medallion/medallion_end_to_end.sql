WITH events AS (SELECT category, try_cast(event_time AS TIMESTAMPTZ) AS time FROM producer_events)
SELECT category, count(*) AS total_events, (SELECT count(*) FROM events) AS bronze_rows,
    bool_and(category IS NOT NULL) OVER () AS silver_passed,
    bool_and(category IS NOT NULL) OVER () AS gate_passed
FROM events
WHERE time_bucket(INTERVAL 5 MINUTE, time) + INTERVAL 15 MINUTE <= (SELECT max(time) FROM events)
GROUP BY category
