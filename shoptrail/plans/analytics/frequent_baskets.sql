WITH RECURSIVE contents AS (
    SELECT DISTINCT session_id, product_id FROM bronze_events
    WHERE event_type IN ('cart', 'purchase') AND session_id IS NOT NULL AND product_id IS NOT NULL
),
totals AS (SELECT count(DISTINCT session_id) AS all_baskets FROM contents),
occurrences (session_id, products) AS (
    SELECT session_id, [product_id] FROM contents
    UNION ALL
    SELECT o.session_id, list_append(o.products, c.product_id)
    FROM occurrences o JOIN contents c ON c.session_id = o.session_id AND c.product_id > o.products[-1]
    QUALIFY count(*) OVER (PARTITION BY o.products, c.product_id)
        >= (SELECT greatest(3, all_baskets / 10000) FROM totals)
)
SELECT products, len(products)::INT AS set_size, count(*) AS baskets,
    count(*) / (SELECT all_baskets FROM totals) AS support
FROM occurrences
WHERE len(products) >= 2
GROUP BY products
