WITH events AS (
    SELECT event_time, category, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        rank() OVER (ORDER BY timezone('UTC', msg_time)::DATE) = 1 AS on_first_day
    FROM decoded_records
),
first_day AS (
    SELECT count(DISTINCT (window_start, category)) AS silver_rows, count(*) AS silver_events
    FROM events
    WHERE on_first_day AND window_start + INTERVAL 15 MINUTE
        <= (SELECT max(event_time) FROM events WHERE on_first_day)
),
all_days AS (
    SELECT count(DISTINCT (window_start, category)), count(*)
    FROM events
    WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max(event_time) FROM events)
)
SELECT 'first_run' AS stage, false AS refused, * FROM first_day
UNION ALL SELECT 'checkpoint_only_reset', true, * FROM first_day
UNION ALL SELECT 'full_reset', false, * FROM all_days
