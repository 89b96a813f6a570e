SELECT event_id, event_time, event_type, user_id, session_id, product_id, category, price,
    msg_partition, msg_offset
FROM decoded_records ANTI JOIN bronze_events USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time, msg_partition, msg_offset) = 1
