WITH used AS (
    SELECT *, row_number() OVER () AS row_no
    FROM (SELECT DISTINCT * FROM bronze_events WHERE event_time IS NOT NULL)
)
SELECT p.event_id, p.user_id, p.product_id, p.event_time AS purchased_at, count(v.row_no) AS views,
    min(v.event_time) AS first_view_at, max(v.event_time) AS last_view_at,
    first(v.session_id ORDER BY v.event_time DESC, v.session_id NULLS LAST) AS last_view_session
FROM used p
LEFT JOIN used v ON v.event_type = 'view' AND v.user_id = p.user_id AND v.product_id = p.product_id
    AND v.event_time BETWEEN p.event_time - INTERVAL 168 HOUR AND p.event_time
WHERE p.event_type = 'purchase'
GROUP BY p.row_no, p.event_id, p.user_id, p.product_id, p.event_time
