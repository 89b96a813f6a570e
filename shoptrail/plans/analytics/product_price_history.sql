WITH observations AS (
    SELECT product_id, event_time, max(price) AS price,
        max(price) IS DISTINCT FROM lag(max(price)) OVER (PARTITION BY product_id ORDER BY event_time)
            AS changed
    FROM bronze_events
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY product_id, event_time
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY product_id ORDER BY event_time) AS version_no
    FROM observations
)
SELECT product_id, version_no, price, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to,
    count(*) AS observations
FROM numbered
GROUP BY product_id, version_no, price
