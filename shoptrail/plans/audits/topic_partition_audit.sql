WITH steps AS (
    SELECT *, lag(msg_offset) OVER log_order AS offset_before, lag(msg_time) OVER log_order AS time_before
    FROM topic_records
    WINDOW log_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, count(*) AS records, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, last_offset - first_offset + 1 - records AS missing_offsets,
    count(*) FILTER (msg_offset - offset_before > 1) AS gaps,
    count(*) FILTER (msg_time < time_before) AS time_reversals,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes
FROM steps
GROUP BY msg_partition
