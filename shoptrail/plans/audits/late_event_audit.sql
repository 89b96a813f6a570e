SELECT msg_partition, msg_offset, event_id, event_time,
    time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
    date_trunc('millisecond', max(event_time) OVER earlier_batches) - INTERVAL 10 MINUTE AS watermark
FROM decoded_records
WINDOW earlier_batches AS (
    ORDER BY date_trunc('minute', msg_time) GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY window_end <= watermark
