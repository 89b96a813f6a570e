WITH events AS (
    SELECT category, price, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end,
        date_trunc('millisecond', max(event_time) OVER ()) - INTERVAL 10 MINUTE AS watermark
    FROM decoded_records
)
SELECT window_start, window_end, category, count(*) AS event_count, avg(price) AS avg_price,
    watermark, window_end + INTERVAL 10 MINUTE AS closes_at
FROM events
WHERE window_end > watermark
GROUP BY ALL
