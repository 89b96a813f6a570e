WITH records AS (SELECT timezone('UTC', msg_time)::DATE AS sent_on, event_id FROM decoded_records),
runs AS (SELECT DISTINCT sent_on AS delivery_date FROM records UNION ALL SELECT NULL)
SELECT row_number() OVER (ORDER BY delivery_date NULLS LAST)::INT AS run_no, delivery_date,
    count(*) FILTER (sent_on = delivery_date) AS rows_added,
    count(sent_on) AS rows_total,
    count(DISTINCT event_id) AS event_ids
FROM runs LEFT JOIN records ON sent_on <= coalesce(delivery_date, 'infinity')
GROUP BY delivery_date
