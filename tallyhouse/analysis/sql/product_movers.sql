WITH changes AS (
    SELECT category, product_id,
        sum(if(year_month = '2018-07', price, 0))::DECIMAL(18,2) AS revenue,
        sum(if(year_month = '2018-06', price, 0))::DECIMAL(18,2) AS previous_revenue,
        (revenue - previous_revenue)::DECIMAL(18,2) AS revenue_change
    FROM sales WHERE category IS NOT NULL GROUP BY category, product_id
)
SELECT category, if(revenue_change > 0, 'up', 'down') AS direction,
    row_number() OVER (
        PARTITION BY category, direction ORDER BY abs(revenue_change) DESC, product_id
    )::INT AS position,
    product_id, revenue, previous_revenue, revenue_change
FROM changes WHERE revenue_change <> 0 QUALIFY position <= 5
