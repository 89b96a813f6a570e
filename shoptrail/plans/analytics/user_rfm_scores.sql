WITH buyers AS (
    SELECT user_id, timezone('UTC', max(event_time))::DATE AS last_day, count(*) AS purchases,
        sum(CASE WHEN price > 0 AND price < 1e9 THEN price::VARCHAR::DECIMAL(12, 2) * 100 ELSE 0 END)::BIGINT
            AS spend_cents
    FROM (SELECT DISTINCT * FROM bronze_events)
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, (max(last_day) OVER () - last_day)::INT AS recency_days, purchases, spend_cents,
    (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
