WITH events AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
        max(event_time) OVER (
            ORDER BY date_trunc('minute', msg_time) GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM decoded_records
),
outcomes AS (
    SELECT delay_minutes, window_end, window_end <= newest_before - to_minutes(delay_minutes) AS dropped
    FROM unnest([0, 1, 5, 10, 30, 60, 360]) AS delays(delay_minutes) LEFT JOIN events ON true
)
SELECT delay_minutes, count(window_end) AS dated_events, count(*) FILTER (dropped) AS dropped_events,
    count(DISTINCT window_end) FILTER (dropped) AS damaged_windows,
    dropped_events / nullif(dated_events, 0) AS dropped_share
FROM outcomes
GROUP BY delay_minutes
