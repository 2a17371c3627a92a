FROM rejections POSITIONAL JOIN (
    SELECT sum(price)::DECIMAL(18,2) AS total_revenue, count(*) AS units_sold,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_unique_id) AS active_customers,
        (sum(price) FILTER (in_period))::DECIMAL(18,2) AS report_revenue
    FROM sales
)
