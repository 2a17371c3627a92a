WITH spans AS (
    SELECT (DATE '2016-02-01' + to_months(range::INT))::DATE AS window_start,
        last_day(window_start + INTERVAL 11 MONTH) AS window_end
    FROM range(19)
),
buyers AS (
    SELECT window_start, window_end, count(DISTINCT order_id) AS bought
    FROM spans LEFT JOIN sales ON purchase_date BETWEEN window_start AND window_end
    GROUP BY window_start, window_end, customer_unique_id
)
SELECT strftime(window_end, '%Y-%m') AS year_month, window_start, window_end,
    count(*) FILTER (bought > 0) AS active_customers,
    count(*) FILTER (bought > 1) AS repeat_customers,
    repeat_customers / nullif(active_customers, 0) AS repeat_purchase_rate
FROM buyers GROUP BY window_start, window_end
