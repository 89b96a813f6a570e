WITH sessions AS (
    SELECT list(event_type ORDER BY event_time, event_id, event_type) AS actions
    FROM (SELECT DISTINCT * FROM bronze_events)
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
        AND event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')
    GROUP BY session_id
),
moves AS (
    SELECT unnest(['start'] || actions) AS from_type, unnest(actions || ['exit']) AS to_type
    FROM sessions
)
SELECT from_type, to_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM moves
GROUP BY from_type, to_type
