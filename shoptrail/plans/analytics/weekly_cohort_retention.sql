WITH activity AS (
    SELECT user_id, date_trunc('week', timezone('UTC', event_time))::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM bronze_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM activity GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM activity JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_users
