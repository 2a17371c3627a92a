WITH views AS (
    SELECT false AS is_after, year_month, order_id, price FROM sales
    UNION ALL
    SELECT true, strftime(purchase_date, '%Y-%m'), order_id, price
    FROM updated_orders JOIN raw_order_items USING (order_id)
    WHERE price > 0 AND order_status = 'delivered'
)
SELECT year_month,
    sum(if(is_after, 0, price))::DECIMAL(18,2) AS revenue_before,
    sum(if(is_after, price, 0))::DECIMAL(18,2) AS revenue_after,
    count(DISTINCT order_id) FILTER (NOT is_after) AS orders_before,
    count(DISTINCT order_id) FILTER (is_after) AS orders_after,
    (revenue_before, orders_before) <> (revenue_after, orders_after) AS is_restated
FROM views GROUP BY year_month
