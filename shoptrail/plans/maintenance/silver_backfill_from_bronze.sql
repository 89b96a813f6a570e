SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    category, count(*) AS event_count, avg(price) AS avg_price
FROM bronze_events
WHERE event_time IS NOT NULL
GROUP BY ALL
