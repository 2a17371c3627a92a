WITH sums AS (
    SELECT grouping(category) = 1 AS is_total, category, sum(price) FILTER (in_period) AS now,
        sum(price) FILTER (purchase_date BETWEEN '2016-12-01' AND '2018-06-30') AS earlier
    FROM sales GROUP BY ROLLUP (category)
)
SELECT is_total, if(is_total, 'Total', category) AS category, now::DECIMAL(18,2) AS revenue,
    if(is_total OR now >= 50000, now / earlier * 100 - 100, NULL)::DECIMAL(27,9)::DECIMAL(18,1)
        AS revenue_mom_pct_material,
    if(is_total, 100, now / sum(now) OVER (PARTITION BY is_total) * 100)
        ::DECIMAL(27,9)::DECIMAL(18,1) AS revenue_share_pct
FROM sums WHERE is_total OR (category IS NOT NULL AND now IS NOT NULL)
