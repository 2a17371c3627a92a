SELECT selection_id, sum(price)::DECIMAL(18,2) AS total_revenue, count(price) AS units_sold,
    count(DISTINCT order_id) AS total_orders, total_revenue / total_orders AS average_order_value,
    sum(freight_value) / total_revenue AS freight_cost_ratio
FROM settings LEFT JOIN selected_sales USING (selection_id) GROUP BY selection_id
