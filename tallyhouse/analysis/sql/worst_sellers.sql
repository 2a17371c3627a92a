SELECT row_number() OVER (ORDER BY s.avg_review_score, seller_id)::INT AS position,
    seller_id, seller_state, coalesce(revenue, 0)::DECIMAL(18,2) AS revenue, review_count,
    avg_review_score::DECIMAL(27,9)::DECIMAL(18,2) AS avg_review_score,
    (late_rate * 100)::DECIMAL(27,9)::DECIMAL(18,1) AS late_delivery_rate_pct
FROM scorecards s WHERE review_count >= 20 QUALIFY position <= 20
