WITH fields AS (
    SELECT msg_time, entry.key AS field_name,
        CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type
    FROM decoded_records, json_each(body) AS entry
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition, msg_offset, entry.key ORDER BY entry.id DESC
    ) = 1
)
SELECT field_name, json_type, count(*) AS records, min(msg_time) AS first_seen,
    max(msg_time) AS last_seen,
    field_name IN (
        'event_id', 'event_time', 'event_type', 'user_id', 'session_id', 'product_id', 'category', 'price'
    ) AS declared
FROM fields
GROUP BY field_name, json_type
