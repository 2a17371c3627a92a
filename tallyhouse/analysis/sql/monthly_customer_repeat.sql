SELECT year_month, count(*) AS active_customers, count(*) FILTER (bought > 1) AS repeat_customers,
    repeat_customers / active_customers AS repeat_purchase_rate
FROM (
    SELECT year_month, customer_unique_id, count(DISTINCT order_id) AS bought
    FROM sales WHERE in_period GROUP BY ALL
)
GROUP BY year_month
