SELECT order_id, customer_id, customer_unique_id, order_status,
    strftime(purchase_date, '%Y%m%d')::INT AS purchase_date_key, purchase_date, order_approved_at,
    delivered_customer_date, estimated_delivery_date, is_late, delivery_days
FROM valid_orders
