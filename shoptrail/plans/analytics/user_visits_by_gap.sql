WITH used AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
        + INTERVAL 30 MINUTE AS follows_pause
    FROM (SELECT DISTINCT * FROM bronze_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
),
numbered AS (
    SELECT *,
        1 + count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit_no
    FROM used
)
SELECT user_id, visit_no, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT session_id) AS sessions
FROM numbered
GROUP BY user_id, visit_no
