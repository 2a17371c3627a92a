WITH contents AS (
    SELECT order_id, is_late, sum(price) AS revenue,
        count(DISTINCT seller_id) > 1 AS several_sellers,
        count(DISTINCT category) > 1 AS several_categories
    FROM sales WHERE in_period GROUP BY order_id, is_late
),
scores AS (
    SELECT several_sellers, several_categories, avg(review_score) AS avg_review_score
    FROM contents JOIN valid_reviews USING (order_id) GROUP BY ALL
)
FROM (
    SELECT several_sellers, several_categories, count(*) AS orders,
        orders / (SELECT count(*) FROM contents) AS order_share,
        sum(revenue)::DECIMAL(18,2) AS revenue, avg(is_late) AS late_rate
    FROM contents GROUP BY several_sellers, several_categories
) LEFT JOIN scores USING (several_sellers, several_categories)
