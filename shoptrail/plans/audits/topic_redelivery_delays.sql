WITH repeats AS (
    SELECT epoch_us(msg_time) - min(epoch_us(msg_time)) OVER (PARTITION BY event_id) AS delay_us
    FROM decoded_records
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time) > 1
)
SELECT memory_minutes, count(delay_us) AS repeats,
    count(*) FILTER (delay_us <= memory_minutes * 60000000::BIGINT) AS caught_repeats,
    caught_repeats / nullif(count(delay_us), 0) AS caught_share
FROM (VALUES (1), (10), (60), (360), (1440)) AS candidates(memory_minutes)
LEFT JOIN repeats ON true
GROUP BY memory_minutes
