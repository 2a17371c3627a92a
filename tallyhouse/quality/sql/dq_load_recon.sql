SELECT 'orders' AS table_name, count(*) AS raw_rows,
    (SELECT orders_rejected FROM rejections) AS rejected_rows, 0 AS unlogged_rows,
    (SELECT count(*) FROM staged_orders) AS staged_rows,
    (SELECT count(*) FROM valid_orders) AS warehouse_rows
FROM raw_orders
UNION ALL
SELECT 'order_items', count(*), count(*) FILTER (price <= 0), count(*) - count(price),
    count(*) FILTER (price > 0), (SELECT count(*) FROM valid_lines)
FROM raw_order_items
UNION ALL
SELECT 'reviews', count(*), (SELECT reviews_rejected FROM rejections),
    count(*) - count(review_score), (SELECT count(*) FROM valid_reviews),
    (SELECT count(*) FROM valid_reviews)
FROM raw_reviews
UNION ALL
SELECT 'customers', count(*), 0, 0, count(*),
    (SELECT count(DISTINCT customer_unique_id) FROM valid_orders)
FROM raw_customers
UNION ALL SELECT 'products', count(*), 0, 0, count(*), count(*) FROM raw_products
UNION ALL SELECT 'sellers', count(*), 0, 0, count(*), count(*) FROM raw_sellers
