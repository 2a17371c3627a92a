SELECT customer_state, count(DISTINCT customer_unique_id) AS persons,
    count(DISTINCT customer_id) AS customer_ids,
    count(DISTINCT customer_unique_id) FILTER (elsewhere) AS persons_with_conflict,
    count(*) FILTER (elsewhere) AS orders_reassigned
FROM (SELECT *, own_state IS DISTINCT FROM customer_state AS elsewhere FROM valid_orders)
GROUP BY ALL
