WITH known AS (
    SELECT user_id, if(bool_or(event_type = 'purchase'), 'buyer', 'browser') AS stored_segment
    FROM bronze_events
    GROUP BY user_id
)
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    if(user_id IS NULL, 'unknown', coalesce(stored_segment, 'new')) AS segment,
    count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases
FROM decoded_records LEFT JOIN known USING (user_id)
WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max(event_time) FROM decoded_records)
GROUP BY ALL
