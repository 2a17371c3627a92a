SELECT selection_id, customer_state,
    row_number() OVER (
        PARTITION BY selection_id ORDER BY sum(price) DESC, customer_state NULLS LAST
    )::INT AS position,
    sum(price)::DECIMAL(18,2) AS revenue, count(DISTINCT customer_unique_id) AS active_customers,
    revenue / count(DISTINCT order_id) AS average_order_value
FROM selected_sales GROUP BY selection_id, customer_state QUALIFY position <= 10
