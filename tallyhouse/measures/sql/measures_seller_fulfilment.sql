SELECT selection_id, avg(delivery_days) FILTER (is_delivered) AS avg_seller_delivery_days,
    avg(is_late) FILTER (is_delivered) AS seller_late_rate,
    avg(is_cancelled::INT) AS seller_cancellation_rate
FROM settings
LEFT JOIN (SELECT DISTINCT ON (selection_id, order_id) * FROM selected_lines) USING (selection_id)
GROUP BY ALL
