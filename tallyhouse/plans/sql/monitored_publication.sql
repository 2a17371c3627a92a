WITH months AS (
    SELECT opens::DATE AS opens, strftime(opens, '%Y-%m') AS year_month
    FROM generate_series(DATE '2017-01-01', DATE '2018-07-01', INTERVAL 1 MONTH) AS series(opens)
),
rejected AS (
    SELECT source, order_purchase_timestamp::DATE AS purchase_date
    FROM (
        SELECT 1 AS source, order_id FROM raw_orders ANTI JOIN staged_orders USING (order_id)
        UNION ALL SELECT 2, order_id FROM raw_order_items WHERE price <= 0
        UNION ALL SELECT 3, order_id FROM raw_reviews WHERE review_score NOT BETWEEN 1 AND 5
    ) JOIN raw_orders USING (order_id)
),
rises AS (
    SELECT year_month
    FROM (SELECT *, date_diff('month', purchase_date, opens) AS back FROM months, rejected)
    GROUP BY year_month, source
    HAVING count_if(back = 0) > count_if(back = 1) AND count_if(back = 1) > count_if(back = 2)
        AND count_if(back = 2) > count_if(back = 3)
),
verdicts AS (
    SELECT year_month,
        (SELECT 100 * avg(is_reviewed::INT) FROM deliveries d WHERE d.year_month <= m.year_month)
            ::DECIMAL(27,9)::DECIMAL(18,2) AS coverage_pct,
        (SELECT count(*) FROM rises r WHERE r.year_month = m.year_month)::INT AS rising_sources
    FROM months m
),
cleared AS (
    SELECT *, (coverage_pct >= 99.33 AND rising_sources = 0) IS TRUE AS is_cleared,
        max(year_month) FILTER (is_cleared) OVER (ORDER BY year_month) AS report_month
    FROM verdicts
)
SELECT *,
    (SELECT sum(price) FROM sales s WHERE in_period AND s.year_month <= report_month)
        ::DECIMAL(18,2) AS report_revenue
FROM cleared
