SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase' AND price > 0 AND isfinite(price)), 0) AS revenue,
    first(category ORDER BY event_time DESC, category DESC) FILTER (category IS NOT NULL) AS last_category
FROM decoded_records
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id
