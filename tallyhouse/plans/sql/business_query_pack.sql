WITH sold AS (FROM sales WHERE in_period),
largest AS (
    SELECT sum(price) AS price FROM sold WHERE seller_listed
    GROUP BY seller_id ORDER BY 1 DESC LIMIT 15
),
results AS (
    SELECT 'headline_period' AS result_name, 1 AS row_count, sum(price) AS revenue FROM sold
    UNION ALL SELECT 'monthly_revenue_trend', count(DISTINCT year_month), sum(price) FROM sold
    UNION ALL
    SELECT 'category_mix', count(DISTINCT category), sum(price) FROM sold WHERE category IS NOT NULL
    UNION ALL
    SELECT 'revenue_by_customer_state', count(DISTINCT [customer_state]), sum(price) FROM sold
    UNION ALL SELECT 'top_sellers', count(*), sum(price) FROM largest
)
SELECT * REPLACE (revenue::DECIMAL(18,2) AS revenue) FROM results
