SELECT seller_id, year_month, count(*) AS orders,
    count(*) FILTER (is_delivered) AS delivered_orders,
    count(*) FILTER (is_delivered AND is_late = 1) AS late_orders,
    count(*) FILTER (is_cancelled) AS cancelled_orders,
    coalesce(sum(reviews), 0)::BIGINT AS review_rows,
    sum(scores) / sum(reviews) AS avg_review_score,
    coalesce(sum(revenue), 0)::DECIMAL(18,2) AS revenue
FROM shipments
SEMI JOIN (
    FROM scorecards WHERE review_count >= 20 ORDER BY avg_review_score, seller_id LIMIT 20
) USING (seller_id)
LEFT JOIN (
    SELECT order_id, count(*) AS reviews, sum(review_score) AS scores
    FROM valid_reviews GROUP BY ALL
) USING (order_id)
GROUP BY seller_id, year_month
