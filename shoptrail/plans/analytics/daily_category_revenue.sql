WITH days AS (
    SELECT timezone('UTC', event_time)::DATE AS event_date, category, count(*) AS events,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'cart') AS carts,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
        coalesce(sum(price) FILTER (event_type = 'purchase' AND price > 0 AND isfinite(price)), 0)
            AS revenue
    FROM (SELECT DISTINCT * FROM bronze_events WHERE event_time IS NOT NULL)
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (
    PARTITION BY category ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
) AS revenue_7d
FROM days
