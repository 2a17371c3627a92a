SELECT avg(if(is_cancelled, 100, 0))::DECIMAL(27,9)::DECIMAL(18,1)
        AS marketplace_cancellation_rate_pct,
    (avg(if(is_cancelled, 100, 0)) FILTER (order_id IN (SELECT order_id FROM valid_lines)))
        ::DECIMAL(27,9)::DECIMAL(18,1) AS seller_scoped_cancellation_rate_pct
FROM valid_orders WHERE in_period
