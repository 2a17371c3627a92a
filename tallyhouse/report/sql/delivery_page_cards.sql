SELECT avg(delivery_days) AS average_delivery_days, avg(1 - is_late) AS on_time_delivery_rate,
    avg(is_late) AS late_delivery_rate,
    (SELECT avg(review_score) FROM deliveries JOIN valid_reviews USING (order_id) WHERE in_period)
        AS average_review_score,
    avg(is_reviewed::INT) FILTER (order_id IN (SELECT order_id FROM sales)) AS review_coverage
FROM deliveries WHERE in_period
