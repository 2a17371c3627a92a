SELECT false AS filters_ignored, count(*) AS total_sellers,
    list_sum(max(amount, 10)) / sum(amount) AS top_10_seller_share,
    (SELECT avg(review_score) FROM deliveries JOIN valid_reviews USING (order_id) WHERE in_period)
        AS average_review_score,
    (SELECT avg(is_cancelled::INT) FROM valid_orders SEMI JOIN shipments USING (order_id))
        AS seller_cancellation_rate
FROM (SELECT sum(price) AS amount FROM sales WHERE in_period GROUP BY seller_id)
