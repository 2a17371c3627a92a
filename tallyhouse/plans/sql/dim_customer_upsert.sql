SELECT customer_unique_id, trim(customer_city, ' ') AS most_recent_customer_city,
    upper(trim(customer_state, ' ')) AS most_recent_customer_state,
    min(purchase_date) FILTER (order_status = 'delivered') OVER person AS first_order_date
FROM updated_orders
WINDOW person AS (PARTITION BY customer_unique_id)
QUALIFY (purchase_date, order_id) = max((purchase_date, order_id)) OVER person
