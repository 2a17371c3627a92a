SELECT sum(price)::DECIMAL(18,2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    total_revenue / total_orders AS average_order_value,
    count(DISTINCT customer_unique_id) AS active_customers,
    (SELECT avg(1 - is_late) FROM deliveries WHERE in_period) AS on_time_delivery_rate,
    coalesce(total_revenue, 0) / (
        SELECT sum(price) FROM sales WHERE purchase_date BETWEEN '2016-12-01' AND '2018-06-30'
    ) - 1 AS revenue_mom_change
FROM sales WHERE in_period
