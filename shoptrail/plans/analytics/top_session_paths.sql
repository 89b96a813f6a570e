WITH turns AS (
    SELECT *
    FROM (SELECT DISTINCT session_id, event_time, event_id, event_type FROM bronze_events)
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
        AND event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')
    QUALIFY event_type IS DISTINCT FROM
        lag(event_type) OVER (PARTITION BY session_id ORDER BY event_time, event_id, event_type)
),
paths AS (
    SELECT string_agg(event_type, '>' ORDER BY event_time, event_id, event_type) AS path
    FROM turns
    GROUP BY session_id
)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS place, path, count(*) AS sessions,
    count(*) / sum(count(*)) OVER () AS share
FROM paths
GROUP BY path
QUALIFY place <= 50
