SELECT review_id, order_id, review_score, date(review_creation_date) AS review_creation_date
FROM valid_reviews
