SELECT customer_state, count(*) AS orders,
    avg(estimated_delivery_date - purchase_date) AS avg_promised_days,
    avg(delivery_days) AS avg_delivery_days,
    list(delivery_days ORDER BY delivery_days)[(9 * count(*) + 9) // 10] AS p90_delivery_days,
    avg(is_late) AS late_rate,
    avg((delivered_customer_date > estimated_delivery_date)::INT) AS late_rate_by_date
FROM deliveries
WHERE in_period AND delivery_days IS NOT NULL AND estimated_delivery_date IS NOT NULL
GROUP BY customer_state
