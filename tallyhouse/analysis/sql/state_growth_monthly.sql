WITH counted AS (
    SELECT customer_state, year_month, price AS now, 0 AS earlier FROM sales
    UNION ALL
    SELECT customer_state, strftime(purchase_date + INTERVAL 1 MONTH, '%Y-%m'), 0, price FROM sales
)
SELECT customer_state, year_month, sum(now)::DECIMAL(18,2) AS revenue,
    sum(earlier)::DECIMAL(18,2) AS previous_revenue,
    (revenue - previous_revenue)::DECIMAL(18,2) AS revenue_change,
    revenue_change / nullif(previous_revenue, 0) AS growth_rate
FROM counted WHERE year_month BETWEEN '2017-01' AND '2018-07'
GROUP BY customer_state, year_month
