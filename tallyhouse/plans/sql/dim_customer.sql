SELECT DISTINCT customer_unique_id, customer_city AS most_recent_customer_city,
    customer_state AS most_recent_customer_state, first_order_date
FROM valid_orders
