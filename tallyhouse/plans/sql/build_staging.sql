SELECT 'orders' AS table_name, count(*) AS row_count FROM staged_orders
UNION ALL SELECT 'order_items', count(*) FROM raw_order_items WHERE price > 0
UNION ALL SELECT 'customers', count(*) FROM raw_customers
UNION ALL SELECT 'products', count(*) FROM raw_products
UNION ALL SELECT 'sellers', count(*) FROM raw_sellers
UNION ALL SELECT 'reviews', count(*) FROM valid_reviews
UNION ALL FROM rejections UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
