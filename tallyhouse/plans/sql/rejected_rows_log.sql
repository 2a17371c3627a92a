SELECT source_table, rejection_reason, order_id, order_item_id, review_id,
    order_purchase_timestamp, order_delivered_customer_date, price, review_score
FROM (
    SELECT 'orders' AS source_table, 'delivered_before_purchase' AS rejection_reason, *
    FROM raw_orders ANTI JOIN staged_orders USING (order_id)
    UNION ALL BY NAME
    SELECT 'order_items' AS source_table, 'non_positive_price' AS rejection_reason, *
    FROM raw_order_items WHERE price <= 0
    UNION ALL BY NAME
    SELECT 'reviews' AS source_table, 'score_out_of_range' AS rejection_reason, *
    FROM raw_reviews WHERE review_score < 1 OR review_score > 5
)
