WITH months AS (
    SELECT year_month, date_trunc('month', min(purchase_date)) AS month_start, count(*) AS orders,
        sum(estimated_delivery_date - purchase_date) / count(*) AS avg_promised_days,
        sum(delivery_days) / count(*) AS avg_delivery_days,
        sum(1 - is_late) / count(*) AS on_time_rate,
        avg((delivery_days <= 14)::INT) AS within_standard_rate
    FROM deliveries
    WHERE delivery_days IS NOT NULL AND estimated_delivery_date IS NOT NULL
    GROUP BY year_month
)
SELECT m.* EXCLUDE (month_start),
    (m.on_time_rate > p.on_time_rate AND m.avg_promised_days - p.avg_promised_days >= 1
        AND m.avg_delivery_days >= p.avg_delivery_days) IS TRUE AS looks_padded
FROM months m LEFT JOIN months p ON p.month_start + INTERVAL 1 MONTH = m.month_start
WHERE m.year_month BETWEEN '2017-01' AND '2018-07'
