"""Explicit schemas for all inputs. Schema inference is never used."""

ORDERS_SCHEMA = """
    order_id string,
    customer_id string,
    order_status string,
    order_purchase_timestamp timestamp_ntz,
    order_approved_at timestamp_ntz,
    order_delivered_customer_date timestamp_ntz,
    order_estimated_delivery_date timestamp_ntz
"""

ORDER_ITEMS_SCHEMA = """
    order_id string,
    order_item_id int,
    product_id string,
    seller_id string,
    price decimal(12,2),
    freight_value decimal(12,2)
"""

CUSTOMERS_SCHEMA = """
    customer_id string,
    customer_unique_id string,
    customer_zip_code_prefix string,
    customer_city string,
    customer_state string
"""

PRODUCTS_SCHEMA = """
    product_id string,
    product_category_name string,
    product_weight_g int,
    product_length_cm int,
    product_height_cm int,
    product_width_cm int
"""

TRANSLATION_SCHEMA = """
    product_category_name string,
    product_category_name_english string
"""

SELLERS_SCHEMA = """
    seller_id string,
    seller_zip_code_prefix string,
    seller_city string,
    seller_state string
"""

REVIEWS_SCHEMA = """
    review_id string,
    order_id string,
    review_score int,
    review_creation_date timestamp_ntz,
    review_comment_message string
"""

PAYMENTS_SCHEMA = """
    order_id string,
    payment_sequential int,
    payment_type string,
    payment_installments int,
    payment_value decimal(12,2)
"""

GEOLOCATION_SCHEMA = """
    geolocation_zip_code_prefix string,
    geolocation_lat double,
    geolocation_lng double,
    geolocation_city string,
    geolocation_state string
"""

ORDER_UPDATES_SCHEMA = ORDERS_SCHEMA + ", exported_at timestamp_ntz"

ITEM_EXPORT_LINES_SCHEMA = "file_name string, line_no int, line string"

REPORT_SELECTIONS_SCHEMA = """
    selection_id bigint,
    start_date date,
    end_date date,
    category string,
    customer_state string,
    seller_state string
"""

TRIAL_ASSIGNMENTS_SCHEMA = """
    trial_id bigint,
    trial_name string,
    start_date date,
    end_date date,
    customer_unique_id string,
    customer_state string,
    arm string
"""

# The nine tables exported by the order system.
EXPORT_SCHEMAS = {
    "raw_orders": ORDERS_SCHEMA,
    "raw_order_items": ORDER_ITEMS_SCHEMA,
    "raw_customers": CUSTOMERS_SCHEMA,
    "raw_products": PRODUCTS_SCHEMA,
    "raw_translation": TRANSLATION_SCHEMA,
    "raw_sellers": SELLERS_SCHEMA,
    "raw_reviews": REVIEWS_SCHEMA,
    "raw_payments": PAYMENTS_SCHEMA,
    "raw_geolocation": GEOLOCATION_SCHEMA,
}

# Optional exports: order updates, incremental exports for later months, saved report filters
# and trial assignments.
OPTIONAL_EXPORT_SCHEMAS = {
    "raw_order_updates": ORDER_UPDATES_SCHEMA,
    "later_orders": ORDERS_SCHEMA,
    "later_customers": CUSTOMERS_SCHEMA,
    "later_order_items": ORDER_ITEMS_SCHEMA,
    "report_selections": REPORT_SELECTIONS_SCHEMA,
    "trial_assignments": TRIAL_ASSIGNMENTS_SCHEMA,
}

# All tables that an input directory can contain.
INPUT_SCHEMAS = {
    **EXPORT_SCHEMAS,
    **OPTIONAL_EXPORT_SCHEMAS,
    "item_export_lines": ITEM_EXPORT_LINES_SCHEMA,
}
