WITH used AS (SELECT DISTINCT * FROM bronze_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_time)
        RANGE BETWEEN 59_999_999 PRECEDING AND CURRENT ROW
    ) AS burst
    FROM used
)
SELECT user_id, max(burst) AS peak_events,
    first(event_time ORDER BY burst DESC, event_time) AS peak_time,
    count(*) AS events, count(DISTINCT session_id) AS sessions,
    count(*) / (SELECT count(*) FROM used) AS traffic_share
FROM bursts
GROUP BY user_id
HAVING max(burst) >= 20
