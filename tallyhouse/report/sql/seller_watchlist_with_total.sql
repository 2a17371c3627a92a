WITH shown AS (
    SELECT seller_id, review_count, avg_review_score, late_rate, revenue
    FROM scorecards WHERE review_count >= 20
),
their_orders AS (
    SELECT order_id, is_delivered, is_late, sum(revenue) AS revenue
    FROM shipments SEMI JOIN shown USING (seller_id) GROUP BY ALL
)
FROM shown
UNION ALL
SELECT NULL, count(DISTINCT review_id), avg(review_score),
    (SELECT avg(is_late) FROM their_orders WHERE is_delivered),
    (SELECT sum(revenue) FROM their_orders)::DECIMAL(18,2)
FROM valid_reviews SEMI JOIN their_orders USING (order_id)
