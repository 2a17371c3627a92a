SELECT order_id, customer_unique_id, order_status, purchase_date,
    coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INT AS is_late,
    date_diff('day', purchase_date, order_delivered_customer_date::DATE)::INT AS delivery_days,
    exported_at
FROM updated_orders
