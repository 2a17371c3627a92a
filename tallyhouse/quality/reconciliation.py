"""Reconciliation of row counts and amounts from the raw exports to the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.numbers import money, sum_or_zero
from tallyhouse.functions.orders import (
    delivered_before_purchase,
    has_valid_price,
    has_valid_score,
    is_cancelled,
    is_delivered,
)
from tallyhouse.operators.joins import lookup_join, merge_aggregates, union_all
from tallyhouse.operators.keys import find_key_violations
from tallyhouse.operators.totals import with_empty_groups
from tallyhouse.sources.lazy import Tables
from tallyhouse.warehouse import star
from tallyhouse.warehouse.dimensions import AMOUNTS, CUSTOMER, DATE
from tallyhouse.warehouse.model import Warehouse

# Maps the exports that can lose rows in joins after staging to their warehouse tables.
STAGING_TO_WAREHOUSE = {
    "orders": "fact_orders",
    "order_items": "fact_order_items",
    "customers": "dim_customer",
}

# Foreign key relationships in the star schema, named <child>_<parent>.
RELATIONSHIPS = (
    "order_customer",
    "order_date",
    "line_order",
    "line_product",
    "line_seller",
    "review_order",
)


class ReconciliationError(ValueError):
    """Raised when metrics fail to reconcile, so the affected table must not be published."""


def load_counts(raw: Tables, warehouse: Warehouse) -> DataFrame:
    """Count each export's rows in the raw, staging and warehouse layers.

    ``unlogged_rows`` are neither staged nor rejected, such as rows with a null price or score.
    """
    staging_filters = {
        "orders": ~delivered_before_purchase(),
        "order_items": has_valid_price(),
        "reviews": has_valid_score(),
        **dict.fromkeys(("customers", "products", "sellers"), F.lit(True)),
    }
    staging_counts = union_all(
        raw[f"raw_{name}"].select(
            F.lit(name).alias("table_name"),
            row_count("raw_rows"),
            F.count_if(~is_valid).alias("rejected_rows"),
            F.count_if(is_valid.isNull()).alias("unlogged_rows"),
            F.count_if(is_valid).alias("staged_rows"),
        )
        for name, is_valid in staging_filters.items()
    )
    warehouse_counts = (
        compute_core_metrics(warehouse)
        .withColumnsRenamed(
            {table: name for name, table in STAGING_TO_WAREHOUSE.items()}
        )
        .unpivot([], list(STAGING_TO_WAREHOUSE), "table_name", "warehouse_rows")
    )
    return merge_aggregates(
        [staging_counts, warehouse_counts], ["table_name"]
    ).withColumn("warehouse_rows", F.coalesce("warehouse_rows", "staged_rows"))


def revenue_bridge(raw: Tables) -> DataFrame:
    """Bucket raw order lines by the first rule that excludes them from category revenue.

    The buckets sum to the order system's total, and the last two sum to the reported revenue.
    """
    products = raw["raw_products"].selectExpr("product_id", "true AS listed")
    lines = (
        raw["raw_order_items"]
        .join(products, "product_id", "left")
        .groupBy("order_id", "listed", has_valid_price().alias("priced"))
        .agg(row_count("lines"), *sum_columns("price"))
    )
    customers = raw["raw_customers"].selectExpr("customer_id", "true AS has_customer")
    orders = (
        raw["raw_orders"]
        .withColumn("has_order", F.lit(True))
        .join(customers, "customer_id", "left")
    )
    bucket_rules = {
        "missing_price": F.isnull("priced"),
        "non_positive_price": ~F.col("priced"),
        "unknown_order": F.isnull("has_order"),
        "rejected_order": delivered_before_purchase(),
        "unknown_customer": F.isnull("has_customer"),
        "cancelled": is_cancelled(),
        "not_delivered": ~is_delivered(),
        "revenue_unlisted_product": F.isnull("listed"),
        "revenue_in_categories": F.lit(True),
    }
    bucket = F.coalesce(
        *(F.when(condition, name) for name, condition in bucket_rules.items())
    )
    tagged = lines.join(orders, "order_id", "left").select(
        bucket.alias("bucket"), "lines", "price"
    )
    return (
        with_empty_groups(tagged, "bucket", bucket_rules)
        .groupBy("bucket")
        .agg(
            sum_or_zero("lines").alias("lines"),
            money(sum_or_zero("price")).alias("amount"),
        )
    )


def orphans(raw: Tables, staged: Tables, warehouse: Warehouse) -> DataFrame:
    """Count rows with an unmatched foreign key for each relationship in the star schema.

    Lines and reviews are read once and share a single join to orders. Foreign keys are then
    pre-aggregated before joining to the parent keys, so a hot key is reduced to a single row.
    """
    orders = warehouse.tables["fact_orders"]
    details = union_all(
        [
            staged["order_items"].selectExpr(
                "order_id", "product_id", "seller_id", "true is_line"
            ),
            staged["reviews"].selectExpr("order_id", "false AS is_line"),
        ]
    )
    joined_details = lookup_join(
        details, orders.selectExpr("order_id", "true AS met"), "order_id"
    )
    # Null out foreign keys that have already matched to reduce the shuffle size.
    detail_keys = joined_details.selectExpr("""stack(3,
            if(is_line, 'line_order', 'review_order'), if(met, NULL, order_id), met,
            if(is_line AND met, 'line_product', NULL), product_id, NULL,
            if(is_line AND met, 'line_seller', NULL), seller_id, NULL
        ) AS (relationship, key, met)""")

    def select_keys(relationship: str, df: DataFrame, key: str) -> DataFrame:
        return df.selectExpr(
            f"'{relationship}' AS relationship", f"string({key}) AS key"
        )

    foreign_keys = [
        select_keys("order_customer", staged["orders"], "customer_id"),
        select_keys("order_date", orders, DATE.key),
        detail_keys.filter("relationship IS NOT NULL"),
    ]
    parents = [
        select_keys("order_customer", raw["raw_customers"], "customer_id"),
        select_keys("order_date", warehouse.dimension(DATE), DATE.key),
        select_keys("line_product", raw["raw_products"], "product_id"),
        select_keys("line_seller", raw["raw_sellers"], "seller_id"),
    ]
    key_counts = (
        union_all(foreign_keys)
        .groupBy("relationship", "key", "met")
        .agg(row_count("copies"))
        .join(
            union_all(parents).withColumn("found", F.lit(True)),
            ["relationship", "key"],
            "left",
        )
        .selectExpr(
            "relationship", "copies", "if(met OR found, NULL, copies) AS orphans"
        )
    )
    return (
        with_empty_groups(key_counts, "relationship", RELATIONSHIPS)
        .groupBy("relationship")
        .agg(
            sum_or_zero("copies").alias("checked_rows"),
            sum_or_zero("orphans").alias("orphan_rows"),
            F.count("orphans").alias("orphan_keys"),
        )
    )


def count_key_violations(warehouse: Warehouse) -> DataFrame:
    """Count the null or duplicate keys that would fail the build, per keyed warehouse table."""
    return union_all(
        find_key_violations(warehouse.tables[name], key).select(
            F.lit(name).alias("table_name"),
            F.lit(key).alias("key_column"),
            row_count("violating_keys"),
            sum_or_zero("row_count").alias("violating_rows"),
        )
        for name, key in star.KEYS.items()
    )


def compute_core_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row with delivered revenue and row counts of tables that should grow each load."""
    return warehouse.orders(None, *AMOUNTS).agg(
        row_count("fact_orders"),
        F.count_distinct(CUSTOMER.key).alias("dim_customer"),
        sum_or_zero("units").alias("fact_order_items"),
        sum_or_zero(F.when(is_delivered(), F.col("revenue"))).alias(
            "delivered_revenue"
        ),
    )


def compute_build_metrics(staged: Tables, warehouse: Warehouse) -> DataFrame:
    """Return one row of validation metrics: row counts, delivered revenue and order-level keys.

    There should be fewer unique customers than order-level keys, or repeat purchases go undetected.
    """
    counts = [
        warehouse.tables[name].agg(row_count(f"{name}_rows")) for name in star.TABLES
    ]
    revenue = warehouse.sold_lines().agg(
        money(F.sum("revenue")).alias("delivered_revenue")
    )
    keys = staged["customers"].agg(
        F.count_distinct("customer_id").alias("distinct_customer_id")
    )
    return merge_aggregates([*counts, revenue, keys])
