SELECT order_id, order_item_id, product_id, seller_id, customer_unique_id, price, freight_value
FROM valid_lines
