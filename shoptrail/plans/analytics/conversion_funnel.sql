WITH viewed AS (
    SELECT session_id, category, min(event_time) AS viewed_at
    FROM bronze_events
    WHERE event_type = 'view' AND session_id IS NOT NULL AND category IS NOT NULL
        AND event_time IS NOT NULL
    GROUP BY ALL
),
carted AS (
    SELECT *, (
        SELECT min(event_time) FROM bronze_events e
        WHERE e.session_id = v.session_id AND e.category = v.category
            AND event_type = 'cart' AND event_time >= viewed_at
    ) AS carted_at
    FROM viewed v
),
bought AS (
    SELECT *, (
        SELECT min(event_time) FROM bronze_events e
        WHERE e.session_id = c.session_id AND e.category = c.category
            AND event_type = 'purchase' AND event_time >= carted_at
    ) AS purchased_at
    FROM carted c
)
SELECT timezone('UTC', viewed_at)::DATE AS view_date, category, count(*) AS viewed,
    count(carted_at) AS carted, count(purchased_at) AS purchased,
    count(purchased_at) / count(*) AS conversion
FROM bought
GROUP BY ALL
