WITH events AS (
    SELECT DISTINCT event_id, event_time, event_type, user_id, session_id, product_id, category, price
    FROM decoded_records
)
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    category, count(*) AS event_count, avg(price) AS avg_price
FROM events
WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM events)
GROUP BY ALL
