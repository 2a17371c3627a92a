WITH shares AS (
    SELECT selection_id, category, fits_category, sum(price)::DECIMAL(18,2) AS revenue,
        revenue / sum(sum(price)) OVER (PARTITION BY selection_id) AS revenue_share
    FROM offered_lines WHERE is_delivered AND fits_dates AND fits_seller
    GROUP BY selection_id, category, fits_category
)
SELECT * EXCLUDE (fits_category),
    row_number() OVER (PARTITION BY selection_id ORDER BY revenue DESC, category NULLS LAST) <= 8
        AS in_top_8
FROM shares WHERE fits_category
