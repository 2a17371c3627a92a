WITH amounts AS (
    SELECT selection_id, seller_id, sum(price) FILTER (fits_seller) AS kept, sum(price) AS whole
    FROM offered_lines WHERE is_delivered AND fits_dates AND fits_category GROUP BY ALL
)
SELECT selection_id, count(kept) AS total_sellers,
    list_sum(max(kept, 10))::DECIMAL(18,2) AS top_10_revenue,
    top_10_revenue / sum(whole) AS top_10_share
FROM settings LEFT JOIN amounts USING (selection_id) GROUP BY selection_id
