SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS date, year(day)::INT AS year,
    month(day)::INT AS month_number, monthname(day) AS month_name,
    strftime(day, '%Y-%m') AS year_month, concat('Q', quarter(day)) AS quarter,
    dayname(day) AS day_of_week, isodow(day) > 5 AS is_weekend, count(order_id) AS orders_placed
FROM (SELECT DATE '2016-01-01' + range::INT AS day FROM range(1096))
LEFT JOIN valid_orders ON purchase_date = day
GROUP BY day
