WITH used AS (
    SELECT * FROM bronze_events
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
),
last_carts AS (
    SELECT session_id, product_id, max(user_id) AS user_id, event_time AS carted_at, max(price) AS price
    FROM used
    WHERE event_type = 'cart'
    GROUP BY session_id, product_id, event_time
    QUALIFY event_time = max(event_time) OVER (PARTITION BY session_id, product_id)
)
SELECT *, (
    SELECT min(event_time) FROM used e
    WHERE e.user_id = c.user_id AND e.product_id = c.product_id AND event_type = 'purchase'
        AND event_time > carted_at AND event_time <= carted_at + INTERVAL 168 HOUR
) AS recovered_at
FROM last_carts c
WHERE NOT EXISTS (
    FROM used e
    WHERE e.session_id = c.session_id AND e.product_id = c.product_id
        AND event_type IN ('purchase', 'remove_from_cart') AND event_time >= carted_at
)
