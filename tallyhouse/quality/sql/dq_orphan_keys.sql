WITH links AS (
    SELECT 'order_customer' AS relationship, customer_id AS id,
        customer_id IN (SELECT customer_id FROM raw_customers) AS found
    FROM staged_orders
    UNION ALL SELECT 'order_date', purchase_date::VARCHAR, in_calendar FROM valid_orders
    UNION ALL
    SELECT 'line_order', order_id, order_id IN (SELECT order_id FROM valid_orders)
    FROM raw_order_items WHERE price > 0
    UNION ALL SELECT 'line_product', product_id, category IS NOT NULL FROM valid_lines
    UNION ALL SELECT 'line_seller', seller_id, seller_listed IS NOT NULL FROM valid_lines
    UNION ALL
    SELECT 'review_order', order_id, order_id IN (SELECT order_id FROM valid_orders)
    FROM valid_reviews
    UNION ALL
    SELECT unnest([
        'order_customer', 'order_date', 'line_order', 'line_product', 'line_seller', 'review_order'
    ]), NULL, NULL
)
SELECT relationship, count(id) AS checked_rows, count(*) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT id) FILTER (NOT found) AS orphan_keys
FROM links GROUP BY ALL
