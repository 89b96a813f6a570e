WITH sessions AS (
    SELECT timezone('UTC', min(event_time))::DATE AS landing_date,
        first(category ORDER BY event_time, category) FILTER (category IS NOT NULL) AS category,
        count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
        sum(price) FILTER (event_type = 'purchase' AND price > 0 AND isfinite(price)) AS spent
    FROM (SELECT DISTINCT * FROM bronze_events)
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY session_id
)
SELECT landing_date, category, count(*) AS sessions, count(*) FILTER (events = 1) AS bounces,
    count(*) FILTER (purchases > 0) AS buying_sessions, coalesce(sum(spent), 0) AS revenue
FROM sessions
GROUP BY landing_date, category
