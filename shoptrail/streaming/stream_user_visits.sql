WITH events AS (
    SELECT user_id, event_time, event_type,
        event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
            + INTERVAL 30 MINUTE AS follows_pause
    FROM decoded_records
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM events
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY user_id, visit
HAVING max(event_time) + INTERVAL 30 MINUTE
    <= (SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 10 MINUTE FROM events)
