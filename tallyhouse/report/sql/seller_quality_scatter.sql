SELECT seller_id, review_count, if(review_count >= 20, avg_review_score, NULL) AS avg_review_score,
    avg_delivery_days, cancellation_rate, revenue
FROM scorecards
