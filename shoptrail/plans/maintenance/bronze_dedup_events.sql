SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM bronze_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_time, event_type, user_id, session_id, product_id, category, price
) = 1
