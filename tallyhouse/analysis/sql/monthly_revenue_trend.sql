WITH months AS (
    SELECT year_month, sum(price)::DECIMAL(18,2) AS revenue, count(DISTINCT order_id) AS orders
    FROM sales WHERE in_calendar GROUP BY ALL
)
SELECT m.*, ((m.revenue * 1000)::HUGEINT // m.orders * 0.001)::DECIMAL(18,2) AS average_order_value,
    (m.revenue / earlier.revenue * 100 - 100)::DECIMAL(27,9)::DECIMAL(18,1) AS revenue_mom_pct
FROM months m ASOF LEFT JOIN months earlier ON earlier.year_month < m.year_month
WHERE m.year_month BETWEEN '2017-01' AND '2018-07'
