SELECT category, count(*) AS total_events, bool_and(category IS NOT NULL) OVER () AS gate_passed
FROM decoded_records
WHERE time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE
    <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM decoded_records)
GROUP BY category
