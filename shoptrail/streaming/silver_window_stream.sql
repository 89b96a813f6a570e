SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    category, count(*) AS event_count, avg(price) AS avg_price
FROM decoded_records
WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM decoded_records)
GROUP BY ALL
