WITH worst AS (
    FROM scorecards WHERE review_count >= 20 ORDER BY avg_review_score, seller_id LIMIT 20
),
listings AS (
    SELECT DISTINCT seller_id, product_id, order_id, is_delivered AND is_late = 1 AS came_late
    FROM valid_lines SEMI JOIN worst USING (seller_id) WHERE in_period
)
SELECT seller_id, product_id, count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (came_late) AS late_orders,
    count(review_score) AS review_rows, avg(review_score) AS avg_review_score
FROM listings LEFT JOIN valid_reviews USING (order_id) GROUP BY ALL
