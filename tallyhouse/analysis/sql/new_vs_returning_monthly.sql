SELECT year_month, count(DISTINCT customer_unique_id) AS active_customers,
    count(DISTINCT customer_unique_id) FILTER (strftime(first_order_date, '%Y-%m') = year_month)
        AS new_customers,
    active_customers - new_customers AS returning_customers
FROM sales WHERE in_period GROUP BY year_month
