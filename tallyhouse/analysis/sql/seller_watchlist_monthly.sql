WITH months AS (
    SELECT range AS step, strftime(DATE '2017-01-01' + to_months(range::INT), '%Y-%m') AS as_of
    FROM range(19)
),
lists AS (
    SELECT step, as_of, seller_id,
        row_number() OVER (
            PARTITION BY step ORDER BY sum(review_score) / count(*), seller_id
        )::INT AS position,
        count(DISTINCT review_id) AS review_count, avg(review_score) AS avg_review_score
    FROM shipments JOIN valid_reviews USING (order_id) JOIN months ON year_month <= as_of
    WHERE seller_listed GROUP BY step, as_of, seller_id HAVING review_count >= 20
    QUALIFY position <= 20
)
SELECT l.as_of AS year_month, l.* EXCLUDE (step, as_of), earlier.step IS NULL AS is_new_entry
FROM lists l
LEFT JOIN lists earlier ON earlier.seller_id = l.seller_id AND earlier.step = l.step - 1
