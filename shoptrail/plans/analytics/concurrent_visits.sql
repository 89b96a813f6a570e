WITH events AS (
    SELECT user_id, event_time,
        event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
            + INTERVAL 30 MINUTE AS follows_pause
    FROM bronze_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM events
),
visits AS (
    SELECT min(event_time) AS started_at, max(event_time) AS ended_at
    FROM numbered
    GROUP BY user_id, visit
),
instants AS (
    SELECT started_at AS instant FROM visits
    UNION
    SELECT unnest(generate_series(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR))
    FROM visits
),
levels AS (
    SELECT instant, count(*) AS open_visits, count(*) FILTER (started_at = instant) AS starting
    FROM instants JOIN visits ON instant BETWEEN started_at AND ended_at
    GROUP BY instant
)
SELECT time_bucket(INTERVAL 1 HOUR, instant) AS hour_start, sum(starting)::BIGINT AS started_visits,
    max(open_visits) AS peak_visits, first(instant ORDER BY open_visits DESC, instant) AS peak_time
FROM levels
GROUP BY hour_start
