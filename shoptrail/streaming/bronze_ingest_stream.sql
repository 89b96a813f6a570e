SELECT event_id, event_time, event_type, user_id, session_id, product_id, category, price
FROM decoded_records
