WITH candidates AS (
    FROM offered_lines WHERE is_delivered AND in_calendar AND fits_category AND fits_seller
)
SELECT selection_id, (sum(price) FILTER (fits_dates))::DECIMAL(18,2) AS total_revenue,
    (sum(price) FILTER (
        purchase_date BETWEEN start_date - to_months(1) AND end_date - to_months(1)
    ))::DECIMAL(18,2) AS revenue_previous_month,
    (sum(price) FILTER (
        purchase_date BETWEEN start_date - to_years(1) AND end_date - to_years(1)
    ))::DECIMAL(18,2) AS revenue_previous_year,
    coalesce(total_revenue, 0) / revenue_previous_month - 1 AS mom_change,
    coalesce(total_revenue, 0) / revenue_previous_year - 1 AS yoy_change,
    if(total_revenue >= 50000, mom_change, NULL) AS mom_change_material
FROM settings LEFT JOIN candidates USING (selection_id) GROUP BY selection_id
