WITH events AS (
    SELECT least(event_time, msg_time) AS credible_time,
        time_bucket(INTERVAL 5 MINUTE, credible_time) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end, category, price
    FROM decoded_records
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_end, category, count(*) AS event_count, avg(price) AS avg_price
FROM events
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(credible_time) FROM events)
GROUP BY window_start, window_end, category
