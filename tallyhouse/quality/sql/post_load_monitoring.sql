WITH checks AS (
    SELECT check_name, observed::DECIMAL(18,2) AS observed, 0::DECIMAL(18,2) AS expected
    FROM rejections UNPIVOT (observed FOR check_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'category_revenue', coalesce(sum(price) FILTER (category IS NOT NULL), 0),
        coalesce(sum(price), 0)
    FROM sales
    UNION ALL
    SELECT 'review_coverage_pct', avg(if(is_reviewed, 100, 0))::DECIMAL(27,9)::DECIMAL(18,2), 99.33
    FROM deliveries
    UNION ALL
    SELECT 'persons', count(DISTINCT customer_unique_id), (SELECT count(*) FROM raw_customers)
    FROM valid_orders
)
SELECT check_name, observed::DECIMAL(18,2) AS observed, expected::DECIMAL(18,2) AS expected,
    CASE check_name
        WHEN 'review_coverage_pct' THEN coalesce(observed >= expected, false)
        WHEN 'persons' THEN observed < expected
        ELSE observed = expected
    END AS passed
FROM checks
