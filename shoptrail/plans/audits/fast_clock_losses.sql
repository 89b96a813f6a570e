WITH events AS (
    SELECT time_bucket(INTERVAL 1 HOUR, msg_time) AS sent_hour,
        time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 15 MINUTE AS closes_at,
        closes_at <= max(event_time) OVER earlier_batches AS dropped,
        closes_at <= max(least(event_time, msg_time)) OVER earlier_batches AS dropped_anyway
    FROM decoded_records
    WHERE event_time IS NOT NULL
    WINDOW earlier_batches AS (
        ORDER BY time_bucket(INTERVAL 1 MINUTE, msg_time)
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT sent_hour, count(*) AS dated_events, count(*) FILTER (dropped) AS dropped_events,
    count(*) FILTER (dropped AND NOT dropped_anyway) AS lost_to_fast_clocks
FROM events
GROUP BY sent_hour
