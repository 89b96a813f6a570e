WITH totals AS (
    SELECT date_trunc('week', timezone('UTC', event_time))::DATE AS week_start, category, product_id,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(*) FILTER (event_type = 'view') AS views,
        coalesce(sum(price) FILTER (event_type = 'purchase' AND price > 0 AND isfinite(price)), 0)
            AS revenue
    FROM (SELECT DISTINCT * FROM bronze_events)
    WHERE event_time IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, category,
    row_number() OVER (
        PARTITION BY week_start, category ORDER BY purchases DESC, views DESC, product_id
    )::INT AS place,
    product_id, purchases, views, revenue
FROM totals
WHERE purchases > 0
QUALIFY place <= 10
