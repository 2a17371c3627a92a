WITH months AS (
    SELECT year_month, last_day(purchase_date) AS closes, day(closes)::INT AS days,
        sum(price)::DECIMAL(18,2) AS revenue
    FROM sales GROUP BY year_month, closes
)
SELECT m.year_month, m.days, m.revenue, m.revenue / m.days AS revenue_per_day,
    m.revenue / p.revenue - 1 AS mom_change,
    (m.revenue / m.days) / (p.revenue / p.days) - 1 AS mom_change_per_day
FROM months m LEFT JOIN months p ON p.closes = m.closes - m.days
WHERE m.year_month BETWEEN '2017-01' AND '2018-07'
