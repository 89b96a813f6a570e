WITH events AS (
    SELECT * FROM decoded_records
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
),
carts AS (SELECT * FROM events WHERE event_type = 'cart'),
purchases AS (SELECT * FROM events WHERE event_type = 'purchase'),
progress AS (
    SELECT date_trunc('millisecond', least(last_cart, last_purchase)) - INTERVAL 10 MINUTE AS watermark
    FROM (SELECT max(event_time) AS last_cart FROM carts),
        (SELECT max(event_time) AS last_purchase FROM purchases)
    WHERE last_cart IS NOT NULL AND last_purchase IS NOT NULL
)
SELECT c.msg_partition AS cart_partition, c.msg_offset AS cart_offset, c.session_id, c.product_id,
    c.event_time AS carted_at, p.event_time AS purchased_at
FROM carts c
LEFT JOIN purchases p ON p.session_id = c.session_id AND p.product_id = c.product_id
    AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTE
WHERE p.event_time IS NOT NULL OR c.event_time + INTERVAL 30 MINUTE < (SELECT watermark FROM progress)
