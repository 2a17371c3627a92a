WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(purchase_date)), max(purchase_date), INTERVAL 1 MONTH
    )) AS opens, max(purchase_date) AS latest
    FROM valid_orders
)
SELECT strftime(opens, '%Y-%m') AS year_month, count(order_id) AS orders,
    count(DISTINCT purchase_date)::INT AS days_with_orders,
    min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
    latest < last_day(opens) AS is_partial
FROM months LEFT JOIN valid_orders ON date_trunc('month', purchase_date) = opens
GROUP BY opens, latest
