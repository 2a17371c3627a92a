SELECT grouping(year_month, category, customer_state, seller_state)::INT AS rolled_up,
    year_month, category, customer_state, seller_state, sum(price)::DECIMAL(18,2) AS revenue,
    count(*) AS units_sold, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_unique_id) AS active_customers
FROM sales WHERE in_period
GROUP BY CUBE (year_month, category, customer_state, seller_state) HAVING count(*) > 0
