SELECT count(on_time) AS on_time_reviews,
    avg(on_time)::DECIMAL(27,9)::DECIMAL(18,2) AS avg_review_score_on_time,
    count(late) AS late_reviews,
    avg(late)::DECIMAL(27,9)::DECIMAL(18,2) AS avg_review_score_late,
    (avg(on_time) - avg(late))::DECIMAL(27,9)::DECIMAL(18,2) AS late_delivery_review_gap
FROM (
    SELECT if(is_late = 0, review_score, NULL) AS on_time,
        if(is_late = 1, review_score, NULL) AS late
    FROM deliveries JOIN valid_reviews USING (order_id) WHERE in_period
)
