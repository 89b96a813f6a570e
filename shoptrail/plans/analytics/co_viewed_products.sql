WITH views AS (
    SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM bronze_events
    WHERE event_type = 'view' AND session_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY session_id, product_id
),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT product_id,
    row_number() OVER (
        PARTITION BY product_id ORDER BY similarity DESC, shared_sessions DESC, other_product_id
    )::INT AS place,
    other_product_id, shared_sessions, similarity
FROM pairs
QUALIFY place <= 5
