WITH offenders AS (
    SELECT count(*) AS checked_rows,
        count(*) - count(event_id) AS event_id_not_null,
        count(*) - count(event_time) AS event_time_not_null,
        count(*) - count(event_type) AS event_type_not_null,
        count(*) - count(user_id) AS user_id_not_null,
        count(*) - count(session_id) AS session_id_not_null,
        count(*) - count(product_id) AS product_id_not_null,
        count(*) - count(category) AS category_not_null,
        count(*) - count(price) AS price_not_null,
        count(*) FILTER (event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase'))
            AS event_type_known,
        count(*) FILTER (category NOT IN ('electronics', 'apparel', 'home', 'beauty', 'sports', 'books'))
            AS category_known,
        count(*) FILTER (product_id NOT IN (SELECT 'P' || range FROM range(1000, 10000)))
            AS product_id_form,
        count(*) FILTER (price NOT BETWEEN 5 AND 500) AS price_between,
        count(event_id) - count(DISTINCT event_id) AS event_id_unique
    FROM bronze_events
)
SELECT expectation, checked_rows, observed, observed = 0 AS success,
    max(observed) OVER () = 0 AS suite_passed
FROM (UNPIVOT offenders ON COLUMNS(* EXCLUDE checked_rows) INTO NAME expectation VALUE observed)
