SELECT 1096::BIGINT AS dim_date_rows,
    count(DISTINCT customer_unique_id) AS dim_customer_rows,
    (SELECT count(*) FROM raw_products) AS dim_product_rows,
    (SELECT count(*) FROM raw_sellers) AS dim_seller_rows,
    count(*) AS fact_orders_rows,
    (SELECT count(*) FROM valid_lines) AS fact_order_items_rows,
    (SELECT count(*) FROM valid_reviews) AS fact_reviews_rows,
    (SELECT sum(price) FROM sales)::DECIMAL(18,2) AS delivered_revenue,
    (SELECT count(DISTINCT customer_id) FROM raw_customers) AS distinct_customer_id
FROM valid_orders
