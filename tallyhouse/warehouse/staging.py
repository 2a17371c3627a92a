"""Staging layer: six cleaned tables, and three that record every rejected row with its reason.

Invalid values are quarantined, never corrected, since any correction would be a guess. The default
rules are row-level checks, so no large table is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.orders import (
    delivered_before_purchase,
    delivery_days,
    has_valid_price,
    has_valid_score,
    late_flag,
    normalised_status,
)
from tallyhouse.functions.text import normalise_state_code, trim_to_null
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.lazy import LazyTables, Tables
from tallyhouse.warehouse.versions import apply_order_updates

REJECTION_TABLES = ("orders_rejected", "order_items_rejected", "reviews_rejected")


@dataclass(frozen=True)
class CleaningOptions:
    """Overrides for the standard order cleaning rules, all disabled by default.

    Attributes:
        normalise_status: Trim and lower-case statuses, for exports with inconsistent formatting.
        late_by_date: Treat a delivery on the estimated date as on time, ignoring the time of day.
        reject_by_key: If an order has duplicate rows, drop all of them when one is rejected.
        apply_updates: Upsert the latest version of each order from ``raw_order_updates``.
    """

    normalise_status: bool = False
    late_by_date: bool = False
    reject_by_key: bool = False
    apply_updates: bool = False


DEFAULT_CLEANING = CleaningOptions()


def rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Return orders delivered before they were purchased; either timestamp could be wrong."""
    return raw_orders.filter(delivered_before_purchase()).select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        F.lit(rules.DELIVERED_BEFORE_PURCHASE).alias("rejection_reason"),
    )


def clean_orders(
    raw_orders: DataFrame,
    options: CleaningOptions = DEFAULT_CLEANING,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Return valid orders of any status with dates, delivery outcome and the ``carry`` columns."""
    if options.reject_by_key:
        valid_orders = raw_orders.join(
            rejected_orders(raw_orders), "order_id", "left_anti"
        )
    else:
        valid_orders = raw_orders.filter(~delivered_before_purchase())
    return valid_orders.select(
        "order_id",
        "customer_id",
        (
            normalised_status().alias("order_status")
            if options.normalise_status
            else "order_status"
        ),
        F.expr("date(order_purchase_timestamp) AS purchase_date"),
        "order_approved_at",
        F.expr("date(order_delivered_customer_date) AS delivered_customer_date"),
        F.expr("date(order_estimated_delivery_date) AS estimated_delivery_date"),
        late_flag(options.late_by_date).alias("is_late"),
        delivery_days().alias("delivery_days"),
        *carry,
    )


def rejected_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Return lines with a non-positive price, which are extraction errors rather than sales."""
    return raw_order_items.filter(~has_valid_price()).select(
        "order_id",
        "order_item_id",
        "price",
        F.lit(rules.NON_POSITIVE_PRICE).alias("rejection_reason"),
    )


def clean_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Return lines with a positive price. Duplicate rows are kept."""
    return raw_order_items.filter(has_valid_price()).selectExpr(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )


def rejected_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return reviews whose score is out of range."""
    return raw_reviews.filter(~has_valid_score()).select(
        "review_id",
        "order_id",
        "review_score",
        F.lit(rules.SCORE_OUT_OF_RANGE).alias("rejection_reason"),
    )


def clean_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return reviews with a valid score, without their text. Duplicate rows and ids are kept."""
    return raw_reviews.filter(has_valid_score()).selectExpr(
        "review_id",
        "order_id",
        "review_score",
        "date(review_creation_date) AS review_creation_date",
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Standardise customer addresses, keeping both the per-order and the unique customer id."""
    return raw_customers.withColumns(
        {
            "customer_city": F.trim("customer_city"),
            "customer_state": normalise_state_code("customer_state"),
        }
    )


def clean_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Standardise seller addresses in the same way as customer addresses."""
    return raw_sellers.withColumns(
        {
            "seller_city": F.trim("seller_city"),
            "seller_state": normalise_state_code("seller_state"),
        }
    )


def build_category_lookup(raw_translation: DataFrame) -> DataFrame:
    """Map each source category name to its ``english`` name, or null if blank or conflicting.

    One row per name prevents the join from duplicating products. It also lets Spark infer that the
    translated products are no larger than the raw ones, and broadcast them when they are small.
    """
    english_name = trim_to_null("product_category_name_english")
    unambiguous_name = F.when(
        F.min(english_name) == F.max(english_name), F.min(english_name)
    )
    return raw_translation.groupBy("product_category_name").agg(
        unambiguous_name.alias("english")
    )


def categorise_products(
    raw_products: DataFrame, raw_translation: DataFrame
) -> DataFrame:
    """Add each product's ``category`` and its translation status, ``kind``.

    Prefer the English name, then the source name, then a default label. Names are joined and
    reported with their source spelling, so that the report matches the source.
    """
    english_name = F.col("english")
    source_name = trim_to_null("product_category_name")
    kind = F.when(english_name.isNotNull(), "translated").when(
        source_name.isNotNull(), "untranslated"
    )
    translated = raw_products.join(
        build_category_lookup(raw_translation), "product_category_name", "left"
    )
    return translated.withColumns(
        {
            "category": F.coalesce(
                english_name, source_name, F.lit(rules.UNCATEGORISED)
            ),
            "kind": kind.otherwise("missing"),
        }
    )


def clean_products(raw_products: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """Return every product with its category and measurements."""
    return categorise_products(raw_products, raw_translation).selectExpr(
        "product_id",
        "category",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def build_staging_tables(
    raw: Tables, options: CleaningOptions = DEFAULT_CLEANING
) -> Tables:
    """Build the nine staging tables from the raw tables."""

    def get_raw_orders() -> DataFrame:
        if options.apply_updates:
            return apply_order_updates(raw["raw_orders"], raw["raw_order_updates"])
        return raw["raw_orders"]

    version_columns = ("exported_at",) if options.apply_updates else ()
    return LazyTables(
        {
            "orders": lambda: clean_orders(get_raw_orders(), options, version_columns),
            "order_items": lambda: clean_order_items(raw["raw_order_items"]),
            "customers": lambda: clean_customers(raw["raw_customers"]),
            "products": lambda: clean_products(
                raw["raw_products"], raw["raw_translation"]
            ),
            "sellers": lambda: clean_sellers(raw["raw_sellers"]),
            "reviews": lambda: clean_reviews(raw["raw_reviews"]),
            "orders_rejected": lambda: rejected_orders(get_raw_orders()),
            "order_items_rejected": lambda: rejected_order_items(
                raw["raw_order_items"]
            ),
            "reviews_rejected": lambda: rejected_reviews(raw["raw_reviews"]),
        }
    )


def build_rejection_log(staged: Tables) -> DataFrame:
    """Union the three rejection tables. Columns absent from a row's source table are null."""
    return union_all(
        staged[name].withColumn("source_table", F.lit(name.removesuffix("_rejected")))
        for name in REJECTION_TABLES
    ).select(
        "source_table",
        "rejection_reason",
        "order_id",
        "order_item_id",
        "review_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "price",
        "review_score",
    )
