WITH shares AS (
    SELECT date_trunc('month', purchase_date) AS opens, category, sum(price) AS revenue,
        sum(price) / sum(sum(price)) OVER (PARTITION BY opens) AS share
    FROM sales GROUP BY opens, category
),
compared AS (
    SELECT coalesce(s.opens, earlier.opens + INTERVAL 1 MONTH) AS opens,
        coalesce(s.category, earlier.category) AS category, coalesce(s.revenue, 0) AS revenue,
        coalesce(s.share, 0) AS share, coalesce(earlier.share, 0) AS earlier_share
    FROM shares s
    FULL JOIN shares earlier
        ON earlier.category IS NOT DISTINCT FROM s.category
        AND earlier.opens + INTERVAL 1 MONTH = s.opens
)
SELECT strftime(opens, '%Y-%m') AS year_month, category, revenue::DECIMAL(18,2) AS revenue,
    share AS revenue_share,
    if(opens - INTERVAL 1 MONTH IN (SELECT opens FROM shares), share - earlier_share, NULL)
        AS share_change
FROM compared
WHERE opens BETWEEN '2017-01-01' AND '2018-07-31' AND opens IN (SELECT opens FROM shares)
