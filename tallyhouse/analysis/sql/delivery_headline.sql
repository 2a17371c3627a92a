SELECT avg(delivery_days)::DECIMAL(27,9)::DECIMAL(18,1) AS average_delivery_days,
    avg(100 - 100 * is_late)::DECIMAL(27,9)::DECIMAL(18,1) AS on_time_delivery_rate_pct,
    avg(100 * is_late)::DECIMAL(27,9)::DECIMAL(18,1) AS late_delivery_rate_pct,
    (SELECT avg(review_score) FROM deliveries JOIN valid_reviews USING (order_id) WHERE in_period)
        ::DECIMAL(27,9)::DECIMAL(18,2) AS average_review_score
FROM deliveries WHERE in_period
