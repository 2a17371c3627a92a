SELECT category, customer_state, sum(price)::DECIMAL(18,2) AS revenue,
    sum(freight_value)::DECIMAL(18,2) AS freight, freight / revenue AS freight_cost_ratio,
    sum(sum(freight_value)) OVER whole / sum(sum(price)) OVER whole AS category_freight_ratio,
    avg(product_weight_g) AS avg_weight_g
FROM sales WHERE in_period AND category IS NOT NULL
GROUP BY category, customer_state
WINDOW whole AS (PARTITION BY category)
