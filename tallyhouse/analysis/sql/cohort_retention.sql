WITH sizes AS (
    SELECT strftime(first_order_date, '%Y-%m') AS cohort_month,
        count(DISTINCT customer_unique_id) AS cohort_size
    FROM deliveries GROUP BY ALL
)
SELECT cohort_month, date_diff('month', first_order_date, purchase_date)::INT AS months_since,
    cohort_size, count(DISTINCT customer_unique_id) AS active_customers,
    sum(price)::DECIMAL(18,2) AS revenue, active_customers / cohort_size AS retention_rate
FROM sales JOIN sizes ON cohort_month = strftime(first_order_date, '%Y-%m')
GROUP BY cohort_month, months_since, cohort_size
