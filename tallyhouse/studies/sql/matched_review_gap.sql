WITH strata AS (
    SELECT seller_id, category, customer_state,
        sum(is_late) AS late, sum(1 - is_late) AS on_time,
        avg(review_score) FILTER (is_late = 0) - avg(review_score) FILTER (is_late = 1) AS gap
    FROM (
        SELECT DISTINCT seller_id, category, customer_state, order_id, is_late
        FROM sales WHERE in_period
    ) JOIN valid_reviews USING (order_id)
    GROUP BY ALL
)
SELECT count(*) AS strata, coalesce(sum(late), 0)::BIGINT AS late_reviews,
    coalesce(sum(on_time), 0)::BIGINT AS on_time_reviews, sum(gap * late) / sum(late) AS matched_gap
FROM strata WHERE gap IS NOT NULL
