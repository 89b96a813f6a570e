SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, category,
    count(*) AS event_count, avg(price) AS avg_price
FROM decoded_records
WHERE window_start + INTERVAL 15 MINUTE > (SELECT max(event_time) FROM decoded_records)
GROUP BY ALL
