WITH months AS (
    SELECT year_month, date_trunc('month', purchase_date) AS opens,
        sum(price)::DECIMAL(18,2) AS revenue, count(DISTINCT order_id) AS orders
    FROM sales WHERE in_calendar GROUP BY ALL
)
SELECT m.year_month, m.revenue, m.orders,
    m.revenue / month_ago.revenue - 1 AS mom_change, m.revenue / year_ago.revenue - 1 AS yoy_change
FROM months m
LEFT JOIN months month_ago ON month_ago.opens + INTERVAL 1 MONTH = m.opens
LEFT JOIN months year_ago ON year_ago.opens + INTERVAL 1 YEAR = m.opens
WHERE last_day(m.opens) <= (SELECT max(purchase_date) FROM valid_orders)
