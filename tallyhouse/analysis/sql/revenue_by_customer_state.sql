SELECT customer_state, sum(price)::DECIMAL(18,2) AS revenue,
    count(DISTINCT customer_unique_id) AS active_customers,
    ((revenue * 1000)::HUGEINT // active_customers * 0.001)::DECIMAL(18,2)
        AS revenue_per_customer,
    ((revenue * 1000)::HUGEINT // count(DISTINCT order_id) * 0.001)::DECIMAL(18,2)
        AS average_order_value
FROM sales WHERE in_period GROUP BY customer_state
