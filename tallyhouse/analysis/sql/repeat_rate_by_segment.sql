WITH segmented AS (
    SELECT customer_unique_id, order_id,
        unnest(['category', 'state', 'price_band']) AS segment_type,
        unnest([category, customer_state, CASE
            WHEN price < 50 THEN 'under_50'
            WHEN price < 100 THEN '50_to_100'
            WHEN price < 200 THEN '100_to_200'
            ELSE 'from_200'
        END]) AS segment
    FROM sales
)
SELECT segment_type, segment, count(*) AS active_customers,
    count(*) FILTER (bought > 1) AS repeat_customers,
    repeat_customers / active_customers AS repeat_purchase_rate
FROM (
    SELECT segment_type, segment, customer_unique_id, count(DISTINCT order_id) AS bought
    FROM segmented GROUP BY ALL
)
GROUP BY segment_type, segment
