SELECT selection_id, filters_ignored, avg(review_score) AS average_review_score,
    avg(review_score) FILTER (is_late = 0) AS avg_score_on_time,
    avg(review_score) FILTER (is_late = 1) AS avg_score_late,
    avg_score_on_time - avg_score_late AS review_gap
FROM settings
LEFT JOIN (FROM selected_orders JOIN valid_reviews USING (order_id) WHERE is_delivered)
    USING (selection_id)
GROUP BY selection_id, filters_ignored
