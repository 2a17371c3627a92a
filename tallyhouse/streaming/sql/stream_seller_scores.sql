SELECT seller_id, count(*) AS review_rows, count(DISTINCT review_id) AS review_count,
    if(review_count >= 20, avg(review_score), NULL) AS avg_review_score
FROM (SELECT DISTINCT seller_id, order_id FROM valid_lines) JOIN valid_reviews USING (order_id)
GROUP BY seller_id
