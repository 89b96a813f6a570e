WITH events AS (
    SELECT category, price, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end,
        max(event_time) OVER () - INTERVAL 10 MINUTE AS last_watermark,
        max(event_time) OVER (
            ORDER BY time_bucket(INTERVAL 6 HOUR, msg_time)
            GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 10 MINUTE AS watermark_on_arrival
    FROM decoded_records
)
SELECT window_start, window_end, category, count(*) AS event_count, avg(price) AS avg_price
FROM events
WHERE window_end <= last_watermark AND (window_end <= watermark_on_arrival) IS NOT TRUE
GROUP BY ALL
