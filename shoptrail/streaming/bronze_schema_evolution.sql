WITH messages AS (
    SELECT *, CASE WHEN msg_time >= TIMESTAMPTZ '2026-03-09 18:00:00+00' THEN body END AS wide
    FROM decoded_records
)
SELECT event_id, event_time, event_type, user_id, session_id, product_id, category, price,
    CASE WHEN json_type(wide, 'device') = 'VARCHAR' THEN wide ->> 'device' END AS device,
    CASE WHEN json_type(wide, 'consent') = 'BOOLEAN' THEN (wide ->> 'consent') = 'true' END AS consent,
    CASE WHEN json_type(wide, 'tags') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(wide, '$.tags[*]'))
        THEN wide ->> '$.tags[*]' END AS tags,
    CASE WHEN json_type(wide, '$.campaign.category') = 'VARCHAR'
        THEN wide ->> '$.campaign.category' END AS campaign_category
FROM messages
