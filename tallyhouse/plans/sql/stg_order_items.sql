FROM raw_order_items WHERE price > 0
