WITH buyers AS (
    SELECT selection_id, customer_unique_id,
        first_order_date BETWEEN start_date AND end_date AS is_new,
        count(DISTINCT order_id) AS bought, sum(price) AS spent
    FROM selected_sales GROUP BY ALL
)
SELECT selection_id, count(bought) AS active_customers, count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (NOT is_new) AS returning_customers,
    count(*) FILTER (bought > 1) AS repeat_customers,
    avg((bought > 1)::INT) AS repeat_purchase_rate, avg(bought) AS orders_per_customer,
    avg(spent) AS revenue_per_customer
FROM settings LEFT JOIN buyers USING (selection_id) GROUP BY ALL
