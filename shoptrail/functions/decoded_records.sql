-- Every topic record with the event that it decodes to. body is the message if it is a JSON object.
WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM topic_records),
bodies AS (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM texts)
SELECT msg_partition, msg_offset, msg_time, msg_value, body,
    body ->> 'event_id' AS event_id,
    CASE WHEN regexp_matches(body ->> 'event_time', ':.*[Z+-]')
        THEN try_cast(body ->> 'event_time' AS TIMESTAMPTZ) END AS event_time,
    body ->> 'event_type' AS event_type,
    body ->> 'user_id' AS user_id,
    body ->> 'session_id' AS session_id,
    body ->> 'product_id' AS product_id,
    body ->> 'category' AS category,
    CASE WHEN json_type(body, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (body ->> 'price')::DOUBLE END AS price
FROM bodies
