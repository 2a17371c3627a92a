WITH reviewed AS (
    SELECT count(*) AS review_rows, sum(review_score) AS score_sum, avg(review_score) AS score,
        CASE
            WHEN count(DISTINCT review_score) > 1 THEN 'conflicting'
            WHEN count(*) > 1 THEN 'agreeing'
            ELSE 'single'
        END AS kind
    FROM deliveries JOIN valid_reviews USING (order_id) WHERE in_period GROUP BY order_id
)
SELECT reviews, count(*) AS orders, sum(review_rows)::BIGINT AS review_rows,
    sum(score_sum) / sum(review_rows) AS avg_score_by_review, avg(score) AS avg_score_by_order
FROM (SELECT *, unnest([kind, 'all']) AS reviews FROM reviewed) GROUP BY reviews
