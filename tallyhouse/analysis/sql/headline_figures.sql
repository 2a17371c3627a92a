SELECT scope, sum(price)::DECIMAL(18,2) AS total_revenue, count(price) AS units_sold,
    count(DISTINCT order_id) AS total_orders,
    ((total_revenue * 1000)::HUGEINT // total_orders * 0.001)::DECIMAL(18,2)
        AS average_order_value,
    count(DISTINCT customer_unique_id) AS active_customers
FROM (VALUES ('full_history'), ('period')) scopes(scope)
LEFT JOIN sales ON in_period OR scope = 'full_history'
GROUP BY scope
