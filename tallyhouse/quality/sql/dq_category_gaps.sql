SELECT
    CASE
        WHEN english_name IS NOT NULL THEN 'translated'
        WHEN own_name IS NOT NULL THEN 'untranslated'
        ELSE 'missing'
    END AS kind,
    category, count(DISTINCT product_id) AS products,
    count(DISTINCT product_id) FILTER (price IS NOT NULL) AS products_sold,
    coalesce(sum(price), 0)::DECIMAL(18,2) AS revenue
FROM products LEFT JOIN (SELECT product_id, price FROM sales) USING (product_id) GROUP BY ALL
