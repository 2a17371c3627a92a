SELECT count(DISTINCT customer_unique_id) AS active_customers,
    count(DISTINCT customer_unique_id) FILTER (first_order_date >= '2017-01-01') AS new_customers,
    active_customers - new_customers AS returning_customers
FROM sales WHERE in_period
