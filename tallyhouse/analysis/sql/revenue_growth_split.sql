WITH months AS (
    SELECT year_month, date_trunc('month', purchase_date) AS opens,
        sum(price)::DECIMAL(18,2) AS revenue, count(DISTINCT order_id) AS orders
    FROM sales GROUP BY ALL
)
SELECT m.year_month, m.revenue, m.orders,
    (m.revenue - earlier.revenue)::DECIMAL(18,2) AS revenue_change,
    (((m.orders - earlier.orders) * earlier.revenue * 1000)::HUGEINT // earlier.orders * 0.001)
        ::DECIMAL(18,2) AS volume_effect,
    (revenue_change - volume_effect)::DECIMAL(18,2) AS value_effect
FROM months m LEFT JOIN months earlier ON earlier.opens + INTERVAL 1 MONTH = m.opens
WHERE m.year_month BETWEEN '2017-01' AND '2018-07'
