WITH lags AS (
    SELECT time_bucket(INTERVAL 1 HOUR, msg_time) AS sent_hour,
        epoch_us(msg_time) - epoch_us(event_time) AS lag
    FROM decoded_records
),
ranked AS (
    SELECT *, count(lag) OVER (PARTITION BY sent_hour ORDER BY lag) AS up_to,
        count(lag) OVER (PARTITION BY sent_hour) AS total
    FROM lags
)
SELECT sent_hour, count(*) AS records, count(lag) AS dated_records,
    count(*) FILTER (lag < 0) AS early_records,
    min(lag) FILTER (100 * up_to >= 50 * total) AS p50_us,
    min(lag) FILTER (100 * up_to >= 95 * total) AS p95_us,
    min(lag) FILTER (100 * up_to >= 99 * total) AS p99_us,
    max(lag) AS max_us
FROM ranked
GROUP BY sent_hour
