SELECT coalesce(month, 'all') AS year_month, count(*) AS orders,
    avg(amount) AS average_order_value, median(amount::DOUBLE) AS median_order_value
FROM (
    SELECT year_month AS month, sum(price) AS amount
    FROM sales WHERE in_period GROUP BY year_month, order_id
)
GROUP BY ROLLUP (month) HAVING count(*) > 0
