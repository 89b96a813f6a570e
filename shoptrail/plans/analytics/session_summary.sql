SELECT session_id,
    first(user_id ORDER BY event_time DESC, user_id DESC) FILTER (user_id IS NOT NULL) AS user_id,
    min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'remove_from_cart') AS removals,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT product_id) AS products,
    coalesce(sum(price) FILTER (event_type = 'purchase' AND price > 0 AND isfinite(price)), 0) AS revenue
FROM (SELECT DISTINCT * FROM bronze_events WHERE session_id IS NOT NULL AND event_time IS NOT NULL)
GROUP BY session_id
