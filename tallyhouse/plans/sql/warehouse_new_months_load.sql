WITH merged_orders AS (
    SELECT order_id, customer_unique_id, order_status = 'delivered' AS is_delivered,
        order_purchase_timestamp::DATE AS purchase_date,
        strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
        min(year_month) FILTER (is_delivered) OVER (PARTITION BY customer_unique_id) AS first_month
    FROM (FROM later_orders UNION ALL FROM raw_orders ANTI JOIN later_orders USING (order_id))
    JOIN (
        FROM later_customers
        UNION ALL FROM raw_customers ANTI JOIN later_customers USING (customer_id)
    ) USING (customer_id)
    WHERE (order_delivered_customer_date < order_purchase_timestamp) IS NOT TRUE
),
merged_lines AS (
    FROM (
        FROM later_order_items
        UNION ALL FROM raw_order_items ANTI JOIN later_order_items USING (order_id)
    ) WHERE price > 0
)
SELECT year_month, count(DISTINCT order_id) AS orders, count(price) AS lines,
    coalesce(sum(price) FILTER (is_delivered), 0)::DECIMAL(18,2) AS revenue,
    count(DISTINCT customer_unique_id) FILTER (is_delivered AND price > 0) AS active_customers,
    count(DISTINCT customer_unique_id) FILTER (
        is_delivered AND price > 0 AND first_month = year_month
    ) AS new_customers,
    year_month > min(year_month) OVER ()
        AND max(max(purchase_date)) OVER () >= last_day(max(purchase_date)) AS in_trend
FROM merged_orders LEFT JOIN merged_lines USING (order_id) GROUP BY year_month
