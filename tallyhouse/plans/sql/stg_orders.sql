SELECT order_id, customer_id, order_status, purchase_date, order_approved_at,
    delivered_customer_date, estimated_delivery_date, is_late, delivery_days
FROM staged_orders
