WITH events AS (SELECT DISTINCT * FROM bronze_events WHERE product_id IS NOT NULL AND isfinite(price)),
medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM events
    WHERE price > 0
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT event_id, event_time, product_id, price, median_price
FROM events JOIN medians USING (product_id)
WHERE price > 4 * median_price OR price < median_price / 4
