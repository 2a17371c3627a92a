SELECT customer_state, count(*) AS delivered_orders,
    avg(delivery_days)::DECIMAL(27,9)::DECIMAL(18,1) AS average_delivery_days,
    avg(100 * is_late)::DECIMAL(27,9)::DECIMAL(18,1) AS late_delivery_rate_pct
FROM deliveries WHERE in_period GROUP BY ALL
