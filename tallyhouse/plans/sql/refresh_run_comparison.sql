WITH runs AS (
    SELECT false AS is_current, order_id, customer_unique_id, order_status FROM valid_orders
    UNION ALL SELECT true, order_id, customer_unique_id, order_status FROM updated_orders
),
run_lines AS (FROM runs JOIN raw_order_items USING (order_id) WHERE price > 0),
parts AS (
    SELECT 'fact_orders' AS figure, is_current, 1::DECIMAL(18,2) AS amount FROM runs
    UNION ALL SELECT 'dim_customer', is_current, 1 FROM runs GROUP BY is_current, customer_unique_id
    UNION ALL SELECT 'fact_order_items', is_current, 1 FROM run_lines
    UNION ALL
    SELECT 'delivered_revenue', is_current, price FROM run_lines WHERE order_status = 'delivered'
    UNION ALL
    SELECT unnest(['fact_orders', 'dim_customer', 'fact_order_items', 'delivered_revenue']), true, 0
)
SELECT figure,
    sum(if(is_current, 0, amount))::DECIMAL(18,2) AS previous_value,
    sum(if(is_current, amount, 0))::DECIMAL(18,2) AS current_value,
    (current_value - previous_value)::DECIMAL(18,2) AS change,
    change < 0 AS has_dropped
FROM parts GROUP BY figure
