WITH keys AS (
    SELECT 'orders.order_id' AS key_name, list(order_id) AS ids FROM raw_orders
    UNION ALL SELECT 'orders.customer_id', list(customer_id) FROM raw_orders
    UNION ALL SELECT 'customers.customer_id', list(customer_id) FROM raw_customers
    UNION ALL SELECT 'products.product_id', list(product_id) FROM raw_products
    UNION ALL SELECT 'sellers.seller_id', list(seller_id) FROM raw_sellers
    UNION ALL
    SELECT 'translation.product_category_name', list(product_category_name) FROM raw_translation
    UNION ALL SELECT 'reviews.review_id', list(review_id) FROM raw_reviews
    UNION ALL SELECT 'order_items.line', list(order_item_id || '/' || order_id) FROM raw_order_items
),
counted AS (
    SELECT key_name, id, count(*) AS copies
    FROM (SELECT key_name, unnest(ids) AS id FROM keys) GROUP BY ALL
)
SELECT key_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, coalesce(max(copies), 0) AS max_rows_per_key,
    repeated_keys = 0 AS passed
FROM (SELECT key_name FROM keys) LEFT JOIN counted USING (key_name) GROUP BY key_name
