WITH sizes AS (
    SELECT sum(price) AS sold FROM sales WHERE in_period GROUP BY seller_id
)
SELECT if(sold < 1, 0, 10 ** floor(log10(sold)))::DECIMAL(18,2) AS from_revenue,
    count(*) AS sellers, sum(sold)::DECIMAL(18,2) AS revenue,
    count(*) / (SELECT count(*) FROM sizes) AS seller_share,
    sum(sold) / (SELECT sum(sold) FROM sizes) AS revenue_share
FROM sizes GROUP BY from_revenue
