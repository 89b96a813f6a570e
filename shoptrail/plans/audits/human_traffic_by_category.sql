WITH events AS (
    SELECT *, count(*) AS copies FROM bronze_events WHERE event_time IS NOT NULL GROUP BY ALL
),
robots AS (
    SELECT user_id
    FROM events
    WHERE user_id IS NOT NULL
    QUALIFY count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_time)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) >= 20
)
SELECT category, sum(copies)::BIGINT AS stored_events, sum(copies - 1)::BIGINT AS repeated_events,
    count(*) FILTER (user_id IN (FROM robots)) AS robot_events,
    count(*) - robot_events AS human_events
FROM events
GROUP BY category
