SELECT category, sum(price)::DECIMAL(18,2) AS revenue, count(*) AS units_sold,
    count(DISTINCT order_id) AS orders,
    ((revenue * 1000)::HUGEINT // orders * 0.001)::DECIMAL(18,2) AS average_order_value,
    (revenue / sum(sum(price)) OVER () * 100)::DECIMAL(27,9)::DECIMAL(18,1) AS revenue_share_pct,
    (sum(freight_value) / revenue * 100)::DECIMAL(27,9)::DECIMAL(18,1) AS freight_cost_ratio_pct
FROM sales WHERE in_period AND category IS NOT NULL GROUP BY category
