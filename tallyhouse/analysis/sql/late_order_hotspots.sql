SELECT customer_state, count(*) AS delivered_orders, sum(is_late)::BIGINT AS late_orders,
    late_orders / nullif(sum(sum(is_late)) OVER (), 0) AS share_of_late_orders,
    late_orders - delivered_orders * sum(sum(is_late)) OVER () / sum(count(*)) OVER ()
        AS excess_late_orders
FROM deliveries WHERE in_period GROUP BY customer_state
