WITH standings AS (
    FROM (SELECT seller_id, sum(revenue) AS sold FROM shipments GROUP BY ALL)
    LEFT JOIN (
        SELECT seller_id, count(DISTINCT review_id) AS reviews, avg(review_score) AS score
        FROM shipments JOIN valid_reviews USING (order_id) GROUP BY ALL
    ) USING (seller_id)
),
verdicts AS (
    SELECT *, reviews >= min_reviews AND score < score_below AS flagged
    FROM (
        SELECT *, unnest([3, 3.5, 4])::DOUBLE AS score_below
        FROM (SELECT *, unnest([10, 20, 50, 100]) AS min_reviews FROM standings)
    )
)
SELECT min_reviews, score_below, count(*) FILTER (reviews >= min_reviews) AS rated_sellers,
    count(*) FILTER (flagged) AS flagged_sellers,
    coalesce(sum(sold) FILTER (flagged), 0)::DECIMAL(18,2) AS flagged_revenue,
    flagged_revenue / sum(sold) AS revenue_share
FROM verdicts GROUP BY min_reviews, score_below
