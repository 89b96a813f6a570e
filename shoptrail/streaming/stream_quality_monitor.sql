SELECT time_bucket(INTERVAL 5 MINUTE, msg_time) AS window_start, count(*) AS records,
    count(*) FILTER (
        coalesce(event_id, event_type, user_id, session_id, product_id, category) IS NULL
        AND event_time IS NULL AND price IS NULL
    ) AS all_null,
    count(*) FILTER (event_time IS NULL) AS undated,
    count(event_time) FILTER (category IS NULL) AS no_category,
    count(event_time) FILTER (price IS NULL) AS no_price,
    (undated + no_category) / records AS defect_share
FROM decoded_records
GROUP BY window_start
