-- The terms in which the other SQL definitions are stated.
-- DuckDB divides in floating point, so a rounded figure is first cast to DECIMAL(27,9). That
-- restores an exact half, which the cast to the final scale then rounds away from zero. Amounts
-- can be too large for that, and are divided as whole thousandths instead.
WITH staged_orders AS (
    SELECT *,
        order_purchase_timestamp::DATE AS purchase_date,
        strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
        order_delivered_customer_date::DATE AS delivered_customer_date,
        order_estimated_delivery_date::DATE AS estimated_delivery_date,
        coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INT
            AS is_late,
        date_diff('day', purchase_date, delivered_customer_date)::INT AS delivery_days,
        order_status = 'delivered' AS is_delivered,
        order_status IN ('canceled', 'unavailable') AS is_cancelled,
        purchase_date BETWEEN '2017-01-01' AND '2018-07-31' AS in_period,
        year(purchase_date) BETWEEN 2016 AND 2018 AS in_calendar
    FROM raw_orders
    WHERE (order_delivered_customer_date < order_purchase_timestamp) IS NOT TRUE
),
valid_orders AS (
    SELECT o.*, customer_unique_id, customer_zip_code_prefix,
        upper(trim(c.customer_state, ' ')) AS own_state,
        first_value(upper(trim(c.customer_state, ' '))) OVER latest_first AS customer_state,
        first_value(trim(c.customer_city, ' ')) OVER latest_first AS customer_city,
        min(purchase_date) FILTER (is_delivered) OVER (PARTITION BY customer_unique_id)
            AS first_order_date
    FROM staged_orders o JOIN raw_customers c USING (customer_id)
    WINDOW latest_first AS (
        PARTITION BY customer_unique_id ORDER BY purchase_date DESC, order_id DESC
    )
),
products AS (
    SELECT p.*,
        nullif(trim(product_category_name_english, ' '), '') AS english_name,
        nullif(trim(product_category_name, ' '), '') AS own_name,
        coalesce(english_name, own_name, 'Uncategorised') AS category
    FROM raw_products p LEFT JOIN raw_translation USING (product_category_name)
),
sellers AS (
    SELECT * REPLACE (
        trim(seller_city, ' ') AS seller_city, upper(trim(seller_state, ' ')) AS seller_state
    ), true AS seller_listed
    FROM raw_sellers
),
valid_reviews AS (
    FROM raw_reviews WHERE review_score BETWEEN 1 AND 5
),
valid_lines AS (
    FROM raw_order_items
    JOIN valid_orders USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN sellers USING (seller_id)
    WHERE price > 0
),
sales AS (
    FROM valid_lines WHERE is_delivered
),
deliveries AS (
    SELECT *, order_id IN (SELECT order_id FROM valid_reviews) AS is_reviewed
    FROM valid_orders WHERE is_delivered
),
-- One row per seller and order of the reporting period that holds one of its lines.
shipments AS (
    SELECT seller_id, seller_state, seller_listed, order_id, year_month,
        is_delivered, is_cancelled, is_late, delivery_days,
        sum(price) FILTER (is_delivered) AS revenue
    FROM valid_lines WHERE in_period GROUP BY ALL
),
scorecards AS (
    SELECT * REPLACE (coalesce(review_count, 0) AS review_count)
    FROM (
        SELECT seller_id, seller_state, sum(revenue)::DECIMAL(18,2) AS revenue,
            avg(is_late) FILTER (is_delivered) AS late_rate,
            avg(delivery_days) FILTER (is_delivered) AS avg_delivery_days,
            avg(is_cancelled::INT) AS cancellation_rate
        FROM shipments WHERE seller_listed GROUP BY ALL
    ) LEFT JOIN (
        SELECT seller_id, count(DISTINCT review_id) AS review_count,
            sum(review_score) / count(*) AS avg_review_score
        FROM shipments JOIN valid_reviews USING (order_id) GROUP BY ALL
    ) USING (seller_id)
),
-- Every line under every saved slicer setting, with the slicers that it passes.
offered_lines AS (
    SELECT s.selection_id, s.start_date, s.end_date, l.*,
        purchase_date BETWEEN start_date AND end_date AS fits_dates,
        coalesce(l.category = s.category, s.category IS NULL) AS fits_category,
        coalesce(l.seller_state = s.seller_state, s.seller_state IS NULL) AS fits_seller
    FROM report_selections s
    JOIN valid_lines l ON coalesce(l.customer_state = s.customer_state, s.customer_state IS NULL)
),
selected_lines AS (
    FROM offered_lines WHERE fits_dates AND fits_category AND fits_seller
),
selected_sales AS (
    FROM selected_lines WHERE is_delivered
),
selected_orders AS (
    SELECT s.selection_id, o.*
    FROM report_selections s
    JOIN valid_orders o ON purchase_date BETWEEN start_date AND end_date
    WHERE coalesce(o.customer_state = s.customer_state, s.customer_state IS NULL)
),
settings AS (
    SELECT selection_id, category IS NOT NULL OR seller_state IS NOT NULL AS filters_ignored
    FROM report_selections
),
-- The valid orders once each has been replaced, or added, by its latest later export.
updated_orders AS (
    SELECT *, order_purchase_timestamp::DATE AS purchase_date
    FROM (
        FROM (FROM raw_orders UNION ALL BY NAME FROM raw_order_updates)
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST) = 1
    ) JOIN raw_customers USING (customer_id)
    WHERE (order_delivered_customer_date < order_purchase_timestamp) IS NOT TRUE
),
rejections AS (
    SELECT
        (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM staged_orders) AS orders_rejected,
        (SELECT count(*) FROM raw_order_items WHERE price <= 0) AS order_items_rejected,
        (SELECT count(*) FROM raw_reviews WHERE review_score < 1 OR review_score > 5)
            AS reviews_rejected
)
