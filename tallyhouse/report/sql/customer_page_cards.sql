SELECT count(*) AS active_customers, count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (NOT is_new) AS returning_customers,
    avg((bought > 1)::INT) AS repeat_purchase_rate, avg(spent) AS revenue_per_customer
FROM (
    SELECT customer_unique_id, first_order_date >= '2017-01-01' AS is_new,
        count(DISTINCT order_id) AS bought, sum(price) AS spent
    FROM sales WHERE in_period GROUP BY ALL
)
