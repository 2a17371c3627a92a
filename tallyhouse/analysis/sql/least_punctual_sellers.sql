SELECT (row_number() OVER (ORDER BY late_rate DESC, seller_id))::INT AS position, *
FROM (
    SELECT seller_id, seller_state, sum(revenue)::DECIMAL(18,2) AS revenue,
        count(*) AS delivered_orders, sum(is_late) / count(*) AS late_rate,
        avg(delivery_days) AS avg_delivery_days
    FROM shipments WHERE is_delivered AND seller_listed GROUP BY seller_id, seller_state
)
WHERE delivered_orders >= 20 AND late_rate > 0
QUALIFY position <= 20
