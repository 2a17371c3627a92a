SELECT count(DISTINCT customer_id) AS order_level_keys,
    count(DISTINCT customer_unique_id) AS persons_ordering,
    count(DISTINCT customer_unique_id) FILTER (NOT is_cancelled) AS persons_not_cancelled,
    count(DISTINCT customer_unique_id) FILTER (is_delivered) AS persons_delivered,
    (SELECT count(DISTINCT customer_unique_id) FROM sales WHERE in_period) AS active_customers
FROM valid_orders WHERE in_period
