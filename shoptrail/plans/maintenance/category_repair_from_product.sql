WITH known AS (SELECT unnest(['electronics', 'apparel', 'home', 'beauty', 'sports', 'books']) AS name),
usual AS (
    SELECT product_id, category AS usual_category
    FROM bronze_events
    WHERE category IN (FROM known)
    GROUP BY product_id, category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1
)
SELECT event_id, product_id, category AS old_category, coalesce(name, usual_category) AS new_category,
    CASE WHEN name IS NOT NULL THEN 'spelling' WHEN usual_category IS NOT NULL THEN 'product'
        ELSE 'unresolved' END AS method
FROM bronze_events
LEFT JOIN usual USING (product_id)
LEFT JOIN known
    ON name = translate(trim(category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE category IS NULL OR category NOT IN (FROM known)
