SELECT selection_id, filters_ignored,
    avg(delivery_days) FILTER (is_delivered) AS average_delivery_days,
    avg(1 - is_late) FILTER (is_delivered) AS on_time_rate,
    avg(is_late) FILTER (is_delivered) AS late_rate,
    avg(is_cancelled::INT) AS cancellation_rate
FROM settings LEFT JOIN selected_orders USING (selection_id) GROUP BY ALL
