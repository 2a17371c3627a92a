WITH routed AS (
    SELECT seller_state, customer_state, delivery_days, delivered_customer_date,
        estimated_delivery_date - purchase_date AS promised_days,
        purchase_date >= '2018-05-01' AS in_trial
    FROM deliveries LEFT JOIN (
        SELECT order_id, max(seller_state) AS seller_state
        FROM valid_lines l GROUP BY order_id HAVING count(DISTINCT l.seller_state) = 1
    ) USING (order_id)
    WHERE in_period AND delivery_days IS NOT NULL AND estimated_delivery_date IS NOT NULL
),
history AS (
    SELECT seller_state, customer_state, grouping(seller_state) = 1 AS whole_state,
        count(*) AS orders,
        list(delivery_days ORDER BY delivery_days)[(9 * count(*) + 9) // 10] AS p90
    FROM routed WHERE delivered_customer_date < '2018-05-01'
    GROUP BY customer_state, ROLLUP (seller_state)
),
trial AS (
    SELECT o.*, coalesce(r.orders, 0) AS earlier_orders,
        if(r.orders >= 20, r.p90, s.p90) AS proposed_days
    FROM routed o
    LEFT JOIN history s ON s.whole_state AND s.customer_state IS NOT DISTINCT FROM o.customer_state
    LEFT JOIN history r ON NOT r.whole_state
        AND r.customer_state IS NOT DISTINCT FROM o.customer_state
        AND r.seller_state IS NOT DISTINCT FROM o.seller_state
    WHERE in_trial
)
SELECT seller_state, customer_state, earlier_orders, count(*) AS trial_orders,
    avg(promised_days) AS avg_promised_days,
    avg((delivery_days <= promised_days)::INT) AS on_time_rate,
    proposed_days, avg((delivery_days <= proposed_days)::INT) AS proposed_on_time_rate
FROM trial GROUP BY ALL
