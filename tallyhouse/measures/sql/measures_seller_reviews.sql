SELECT selection_id, count(DISTINCT review_id) AS seller_review_count,
    if(seller_review_count >= 20, avg(review_score), NULL) AS avg_seller_review_score,
    count(DISTINCT order_id) FILTER (is_delivered AND review_id IS NOT NULL) AS reviewed_orders,
    reviewed_orders / nullif(count(DISTINCT order_id) FILTER (is_delivered), 0) AS review_coverage
FROM settings
LEFT JOIN (SELECT DISTINCT selection_id, order_id, is_delivered FROM selected_lines)
    USING (selection_id)
LEFT JOIN valid_reviews USING (order_id)
GROUP BY selection_id
