SELECT order_status, lower(trim(order_status, ' ')) AS normalised_status,
    count(DISTINCT order_id) AS orders, sum(if(price > 0, price, 0))::DECIMAL(18,2) AS line_value,
    normalised_status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'processing')
        AS is_known,
    normalised_status IN ('delivered', 'canceled', 'unavailable')
        AND normalised_status <> order_status AS missed_by_filters
FROM raw_orders LEFT JOIN raw_order_items USING (order_id) GROUP BY order_status
