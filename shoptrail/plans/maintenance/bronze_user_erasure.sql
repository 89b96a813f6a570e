WITH by_user AS (
    SELECT *, user_id <> '' AND count(*) FILTER (event_time >= TIMESTAMPTZ '2026-02-16 00:00:00+00')
        OVER (PARTITION BY user_id) = 0 AS dormant
    FROM bronze_events
), judged AS (
    SELECT *, dormant OR (coalesce(user_id, '') = '' AND session_id <> ''
        AND bool_or(dormant) OVER (PARTITION BY session_id)) AS erased
    FROM by_user
)
SELECT if(erased, NULL, event_id) AS event_id, event_time, event_type,
    if(erased, NULL, user_id) AS user_id, if(erased, NULL, session_id) AS session_id,
    product_id, category, price
FROM judged
