WITH arrivals AS (
    SELECT order_id, delivered_customer_date - estimated_delivery_date AS delay,
        CASE
            WHEN delay < -7 THEN 'over_a_week_early'
            WHEN delay < 0 THEN 'up_to_a_week_early'
            WHEN delay = 0 THEN 'on_the_day'
            WHEN delay <= 3 THEN '1_to_3_days_late'
            WHEN delay <= 7 THEN '4_to_7_days_late'
            ELSE 'over_a_week_late'
        END AS arrival
    FROM deliveries WHERE in_period AND delay IS NOT NULL
)
FROM (
    SELECT arrival, avg(delay) AS avg_days_after_estimate, count(*) AS orders
    FROM arrivals GROUP BY ALL
) JOIN (
    SELECT arrival, count(review_score) AS review_rows, avg(review_score) AS avg_review_score
    FROM arrivals LEFT JOIN valid_reviews USING (order_id) GROUP BY ALL
) USING (arrival)
