WITH activity AS (
    SELECT DISTINCT user_id, timezone('UTC', event_time)::DATE AS day,
        min(day) OVER (PARTITION BY user_id) AS first_day
    FROM bronze_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users
FROM (SELECT DISTINCT day AS event_date FROM activity)
JOIN activity ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
