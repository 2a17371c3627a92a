SELECT year_month, category, sum(price)::DECIMAL(18,2) AS revenue, count(*) AS units_sold,
    sum(freight_value)::DECIMAL(18,2) AS freight
FROM sales GROUP BY ALL
