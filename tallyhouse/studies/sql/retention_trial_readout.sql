WITH members AS (
    SELECT DISTINCT trial_id, customer_unique_id, arm, EXISTS (
        FROM later_orders JOIN later_customers c USING (customer_id)
        JOIN later_order_items USING (order_id)
        WHERE c.customer_unique_id = a.customer_unique_id AND order_status = 'delivered'
            AND price > 0 AND (order_delivered_customer_date < order_purchase_timestamp) IS NOT TRUE
            AND order_purchase_timestamp::DATE BETWEEN a.start_date AND a.end_date
    ) AS repeats
    FROM trial_assignments a
),
arms AS (
    SELECT trial_id,
        count(*) FILTER (arm = 'test') AS test_persons,
        count(*) FILTER (arm = 'control') AS control_persons,
        count(*) FILTER (arm = 'test' AND repeats) AS test_repeaters,
        count(*) FILTER (arm = 'control' AND repeats) AS control_repeaters,
        test_repeaters / nullif(test_persons, 0) AS test_rate,
        control_repeaters / nullif(control_persons, 0) AS control_rate,
        test_rate - control_rate AS lift,
        1.96 * sqrt(test_rate * (1 - test_rate) / test_persons
            + control_rate * (1 - control_rate) / control_persons) AS margin
    FROM members GROUP BY trial_id
)
SELECT * EXCLUDE (margin), lift - margin AS lift_low, lift + margin AS lift_high,
    0 NOT BETWEEN lift_low AND lift_high AS is_significant
FROM arms
