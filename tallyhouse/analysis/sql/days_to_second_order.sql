WITH histories AS (
    SELECT list(purchase_date ORDER BY purchase_date) AS days
    FROM (SELECT DISTINCT customer_unique_id, order_id, purchase_date FROM sales)
    GROUP BY customer_unique_id HAVING count(*) > 1
)
SELECT ((days[2] - days[1]) // 30 * 30)::INT AS from_days, count(*) AS customers,
    sum(count(*)) OVER (ORDER BY from_days) / (SELECT count(*) FROM histories) AS cumulative_share
FROM histories GROUP BY from_days
