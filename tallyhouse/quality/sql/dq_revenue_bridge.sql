WITH filed AS (
    SELECT price,
        CASE
            WHEN price IS NULL THEN 1
            WHEN price <= 0 THEN 2
            WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 3
            WHEN order_id NOT IN (SELECT order_id FROM staged_orders) THEN 4
            WHEN customer_unique_id IS NULL THEN 5
            WHEN is_cancelled THEN 6
            WHEN NOT is_delivered THEN 7
            WHEN product_id NOT IN (SELECT product_id FROM raw_products) THEN 8
            ELSE 9
        END AS step
    FROM raw_order_items LEFT JOIN valid_orders USING (order_id)
)
SELECT bucket, count(filed.step) AS lines, coalesce(sum(price), 0)::DECIMAL(18,2) AS amount
FROM (
    VALUES (1, 'missing_price'), (2, 'non_positive_price'), (3, 'unknown_order'),
        (4, 'rejected_order'), (5, 'unknown_customer'), (6, 'cancelled'), (7, 'not_delivered'),
        (8, 'revenue_unlisted_product'), (9, 'revenue_in_categories')
) buckets(step, bucket)
LEFT JOIN filed ON filed.step = buckets.step
GROUP BY bucket
