SELECT grouping(customer_state) = 1 AS is_total, customer_state,
    sum(price)::DECIMAL(18,2) AS revenue, count(DISTINCT customer_unique_id) AS active_customers,
    revenue / active_customers AS revenue_per_customer,
    revenue / count(DISTINCT order_id) AS average_order_value
FROM sales WHERE in_period GROUP BY ROLLUP (customer_state)
