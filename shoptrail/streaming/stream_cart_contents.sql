WITH events AS (
    SELECT DISTINCT event_id, event_time, event_type, user_id, session_id, product_id, category, price
    FROM decoded_records
    WHERE event_type IN ('cart', 'remove_from_cart', 'purchase')
        AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
),
histories AS (
    SELECT user_id, product_id, max(event_time) AS updated_at,
        list(if(event_type = 'cart', 1, -1) ORDER BY event_time, event_type <> 'cart') AS changes
    FROM events
    GROUP BY user_id, product_id
)
SELECT user_id, product_id,
    list_reduce(changes, lambda held, change: greatest(held + change, 0), 0)::BIGINT AS quantity,
    updated_at
FROM histories
WHERE quantity > 0
