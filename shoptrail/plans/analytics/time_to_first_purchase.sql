WITH users AS (
    SELECT first(category ORDER BY event_time, category NULLS LAST) AS first_category,
        min(event_time) AS first_seen, min(event_time) FILTER (event_type = 'purchase') AS bought_at,
        max(max(event_time)) OVER () AS observed_until
    FROM bronze_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
), waits AS (
    SELECT first_category,
        ((epoch_us(coalesce(bought_at, observed_until)) - epoch_us(first_seen)) // 86400000000)::INT AS wait_days,
        count(bought_at) AS bought, count(*) - count(bought_at) AS not_yet
    FROM users
    GROUP BY 1, 2
), risks AS (
    SELECT first_category, wait_days,
        (sum(bought + not_yet) OVER (PARTITION BY first_category ORDER BY wait_days DESC))::BIGINT AS at_risk,
        bought, not_yet
    FROM waits
)
SELECT *, 1 - product(1 - bought / at_risk) OVER (PARTITION BY first_category ORDER BY wait_days) AS bought_share
FROM risks
