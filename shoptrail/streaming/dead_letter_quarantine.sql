SELECT msg_partition, msg_offset, msg_time,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'malformed'
        WHEN (body ->> 'event_time') IS NOT NULL AND event_time IS NULL THEN 'bad_time'
        WHEN (body ->> 'price') IS NOT NULL AND price IS NULL THEN 'bad_price'
    END AS reason,
    coalesce(octet_length(msg_value), 0) AS n_bytes
FROM decoded_records
WHERE reason IS NOT NULL
