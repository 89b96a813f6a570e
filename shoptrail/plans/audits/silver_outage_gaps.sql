WITH neighbours AS (
    SELECT start_time + INTERVAL 5 MINUTE AS gap_start,
        lead(start_time) OVER (ORDER BY start_time) AS gap_end
    FROM (SELECT DISTINCT time_window.start_time FROM silver_windows)
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 300_000_000 AS missing_windows
FROM neighbours
WHERE gap_end >= gap_start + INTERVAL 30 MINUTE
