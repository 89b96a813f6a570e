WITH views AS (
    SELECT product_id, event_time FROM decoded_records
    WHERE event_type = 'view' AND product_id IS NOT NULL AND event_time IS NOT NULL
),
counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(15 * step) AS window_start,
        window_start + INTERVAL 1 HOUR AS window_end, product_id, count(*) AS views
    FROM views, range(4) AS steps(step)
    GROUP BY ALL
)
SELECT window_start, window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY views DESC, product_id)::INT AS place,
    product_id, views
FROM counts
WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM views)
QUALIFY place <= 5
