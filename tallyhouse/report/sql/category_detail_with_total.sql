SELECT grouping(category) = 1 AS is_total, category, sum(price)::DECIMAL(18,2) AS revenue,
    count(*) AS units_sold, count(DISTINCT order_id) AS orders,
    revenue / orders AS average_order_value, revenue / max(sum(price)) OVER () AS revenue_share
FROM sales WHERE in_period GROUP BY ROLLUP (category)
