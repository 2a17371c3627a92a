SELECT year_month, sum(price)::DECIMAL(18,2) AS revenue,
    sum(if(strftime(first_order_date, '%Y-%m') = year_month, price, 0))::DECIMAL(18,2)
        AS new_customer_revenue,
    new_customer_revenue / revenue AS new_customer_share
FROM sales WHERE in_period GROUP BY year_month
