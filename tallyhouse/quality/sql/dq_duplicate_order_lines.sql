SELECT order_id, order_item_id, count(*) AS row_count,
    count(DISTINCT (product_id, seller_id, price, freight_value)) AS distinct_versions,
    sum(price)::DECIMAL(18,2) AS total_price
FROM raw_order_items WHERE price > 0 GROUP BY ALL HAVING row_count > 1
