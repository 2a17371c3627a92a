SELECT order_id, exported_at, order_status,
    coalesce(order_delivered_customer_date < order_purchase_timestamp, false) AS is_rejected,
    CASE WHEN NOT is_rejected THEN
        coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INT
    END AS is_late,
    CASE WHEN NOT is_rejected THEN
        date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)::INT
    END AS delivery_days,
    count(*) OVER (PARTITION BY order_id) AS exports_seen
FROM (SELECT DISTINCT * FROM raw_order_updates)
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY order_id)
