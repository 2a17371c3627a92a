SELECT count(*) AS total_sellers,
    (list_sum(max(amount, 10)) / sum(amount) * 100)::DECIMAL(27,9)::DECIMAL(18,1)
        AS top_10_seller_revenue_share_pct
FROM (SELECT sum(price) AS amount FROM sales WHERE in_period GROUP BY seller_id)
