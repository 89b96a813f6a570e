SELECT event_id, count(*) AS copies,
    list_filter(
        [
            if(count(DISTINCT [event_time]) > 1, 'event_time', NULL),
            if(count(DISTINCT [event_type]) > 1, 'event_type', NULL),
            if(count(DISTINCT [user_id]) > 1, 'user_id', NULL),
            if(count(DISTINCT [session_id]) > 1, 'session_id', NULL),
            if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
            if(count(DISTINCT [category]) > 1, 'category', NULL),
            if(count(DISTINCT [price]) > 1, 'price', NULL)
        ],
        lambda name: name IS NOT NULL
    ) AS differing_fields
FROM bronze_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING len(differing_fields) > 0
