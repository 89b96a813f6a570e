WITH windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
        count(*) AS events
    FROM decoded_records
    WHERE event_time IS NOT NULL
    GROUP BY window_end
), batches AS (
    SELECT date_trunc('minute', msg_time) + INTERVAL 1 MINUTE AS batch_end,
        date_trunc('millisecond', max(event_time)) - INTERVAL 10 MINUTE AS watermark
    FROM decoded_records
    GROUP BY batch_end
)
SELECT window_end, events, min(batch_end) AS closed_at,
    date_diff('second', window_end, closed_at) AS wait_seconds
FROM windows LEFT JOIN batches ON window_end <= watermark
GROUP BY window_end, events
