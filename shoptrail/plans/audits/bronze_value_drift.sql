WITH fields AS (
    SELECT timezone('UTC', event_time)::DATE AS event_date,
        unnest(['event_type', 'category', 'price']) AS field_name,
        unnest([event_type, category, CASE
            WHEN price <= 0 OR NOT isfinite(price) THEN 'not payable'
            WHEN price <= 5 THEN 'up to 5'
            WHEN price <= 20 THEN 'up to 20'
            WHEN price <= 50 THEN 'up to 50'
            WHEN price <= 100 THEN 'up to 100'
            WHEN price <= 200 THEN 'up to 200'
            WHEN price <= 500 THEN 'up to 500'
            WHEN price > 500 THEN 'above 500'
        END]) AS field_value
    FROM bronze_events
    WHERE event_time IS NOT NULL
), counts AS (
    SELECT event_date + days_later::INT AS event_date, field_name, field_value,
        count(*) FILTER (days_later = 0) AS today, count(*) FILTER (days_later > 0) AS earlier
    FROM fields, range(8) AS week(days_later)
    GROUP BY 1, 2, 3
), totals AS (
    SELECT *, (sum(today) OVER field)::BIGINT AS events,
        (sum(earlier) OVER field)::BIGINT AS baseline_events
    FROM counts
    WINDOW field AS (PARTITION BY event_date, field_name)
), gains AS (
    SELECT *, today / events - earlier / baseline_events AS gain
    FROM totals
    WHERE events > 0 AND baseline_events > 0
)
SELECT event_date, field_name, events, baseline_events, sum(abs(gain)) / 2 AS drift,
    first(field_value ORDER BY gain DESC, field_value DESC NULLS LAST) AS rising_value
FROM gains
GROUP BY event_date, field_name, events, baseline_events
