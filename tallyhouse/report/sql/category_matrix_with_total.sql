WITH sums AS (
    SELECT grouping(category) = 1 AS is_total, category, sum(price) FILTER (in_period) AS now,
        sum(price) FILTER (purchase_date BETWEEN '2016-12-01' AND '2018-06-30') AS earlier
    FROM sales GROUP BY ROLLUP (category)
)
SELECT is_total, category, now::DECIMAL(18,2) AS revenue,
    if(now >= 50000, now / earlier - 1, NULL) AS revenue_mom_change_material,
    now / max(now) OVER () AS revenue_share
FROM sums WHERE is_total OR now IS NOT NULL
