WITH bills AS (
    SELECT order_id, sum(price) + coalesce(sum(freight_value), 0) AS due
    FROM raw_order_items WHERE price > 0 GROUP BY ALL
),
receipts AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS received FROM raw_payments GROUP BY ALL
)
SELECT
    CASE
        WHEN received = due THEN 'matched'
        WHEN received > due THEN 'paid_more'
        WHEN received < due THEN 'paid_less'
        WHEN due IS NULL THEN 'no_lines'
        ELSE 'no_payment'
    END AS outcome,
    count(*) AS orders, coalesce(sum(due), 0)::DECIMAL(18,2) AS charged,
    coalesce(sum(received), 0)::DECIMAL(18,2) AS paid
FROM bills FULL JOIN receipts USING (order_id) GROUP BY ALL
