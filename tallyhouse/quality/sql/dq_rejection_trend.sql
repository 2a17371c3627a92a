WITH verdicts AS (
    SELECT 'orders' AS source_table, order_id,
        order_delivered_customer_date < order_purchase_timestamp AS is_bad
    FROM raw_orders
    UNION ALL SELECT 'order_items', order_id, price <= 0 FROM raw_order_items
    UNION ALL SELECT 'reviews', order_id, review_score < 1 OR review_score > 5 FROM raw_reviews
),
months AS (
    SELECT source_table, date_trunc('month', order_purchase_timestamp) AS opens,
        count(*) AS raw_rows, count(*) FILTER (is_bad) AS bad
    FROM verdicts LEFT JOIN raw_orders USING (order_id) GROUP BY ALL
)
SELECT m.source_table, strftime(m.opens, '%Y-%m') AS year_month, m.raw_rows, m.bad AS rejected_rows,
    coalesce(m.bad > a.bad AND a.bad > b.bad AND b.bad > coalesce(c.bad, 0), false)
        AS sustained_rise
FROM months m
LEFT JOIN months a ON a.source_table = m.source_table AND a.opens + to_months(1) = m.opens
LEFT JOIN months b ON b.source_table = m.source_table AND b.opens + to_months(2) = m.opens
LEFT JOIN months c ON c.source_table = m.source_table AND c.opens + to_months(3) = m.opens
