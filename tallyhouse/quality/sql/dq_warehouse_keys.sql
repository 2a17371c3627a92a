WITH keys AS (
    SELECT DISTINCT 'dim_customer' AS table_name, customer_unique_id AS id FROM valid_orders
    UNION ALL SELECT 'dim_product', product_id FROM products
    UNION ALL SELECT 'dim_seller', seller_id FROM sellers
    UNION ALL SELECT 'fact_orders', order_id FROM valid_orders
),
broken AS (
    SELECT table_name, id, count(*) AS copies FROM keys GROUP BY ALL HAVING copies > 1 OR id IS NULL
)
SELECT table_name, key_column, count(copies) AS violating_keys,
    coalesce(sum(copies), 0)::BIGINT AS violating_rows
FROM (
    VALUES ('dim_date', 'date_key'), ('dim_customer', 'customer_unique_id'),
        ('dim_product', 'product_id'), ('dim_seller', 'seller_id'), ('fact_orders', 'order_id')
) keyed(table_name, key_column)
LEFT JOIN broken USING (table_name)
GROUP BY ALL
