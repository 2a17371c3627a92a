SELECT row_number() OVER (ORDER BY sum(price) DESC, seller_id)::INT AS position,
    seller_id, seller_state, sum(price)::DECIMAL(18,2) AS revenue,
    count(DISTINCT order_id) AS orders
FROM sales WHERE in_period AND seller_listed GROUP BY seller_id, seller_state
QUALIFY position <= 15
