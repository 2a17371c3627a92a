WITH buyers AS (
    SELECT unnest(['lifetime', 'period']) AS scope,
        unnest([count(DISTINCT order_id), count(DISTINCT order_id) FILTER (in_period)]) AS bought
    FROM sales GROUP BY customer_unique_id
    UNION ALL VALUES ('lifetime', 0), ('period', 0)
)
SELECT scope, count(*) FILTER (bought > 0) AS active_customers,
    count(*) FILTER (bought > 1) AS repeat_customers,
    (repeat_customers / nullif(active_customers, 0) * 100)::DECIMAL(27,9)::DECIMAL(18,2)
        AS repeat_purchase_rate_pct
FROM buyers GROUP BY scope
