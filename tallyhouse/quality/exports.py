"""Quality checks on the raw exports: key uniqueness, status values and rejected row counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.dates import month_index, month_label
from tallyhouse.functions.numbers import money, sum_or_zero
from tallyhouse.functions.orders import (
    delivered_before_purchase,
    has_valid_price,
    has_valid_score,
    normalised_status,
)
from tallyhouse.operators.joins import merge_aggregates, union_all
from tallyhouse.operators.sieve import find_candidate_duplicates
from tallyhouse.sources.lazy import Tables

# The declared unique keys of each export. The prefix before the dot is the table name.
DECLARED_KEYS = {
    "orders.order_id": ["order_id"],
    "orders.customer_id": ["customer_id"],
    "customers.customer_id": ["customer_id"],
    "products.product_id": ["product_id"],
    "sellers.seller_id": ["seller_id"],
    "translation.product_category_name": ["product_category_name"],
    "reviews.review_id": ["review_id"],
    "order_items.line": ["order_id", "order_item_id"],
}

# Rejections must increase for this many consecutive months to count as a sustained increase.
MIN_CONSECUTIVE_INCREASES = 3


def key_uniqueness(raw: Tables) -> DataFrame:
    """Check each declared key for uniqueness before the build relies on it."""
    return union_all(
        _profile_key(raw[f"raw_{name.split('.')[0]}"], name, columns)
        for name, columns in DECLARED_KEYS.items()
    )


def duplicate_lines(order_items: DataFrame) -> DataFrame:
    """Find duplicate keys in staged order lines, which silently double-count revenue.

    ``distinct_versions`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    key = ["order_id", "order_item_id"]
    return (
        find_candidate_duplicates(order_items, key)
        .groupBy(*key, "product_id", "seller_id", "price", "freight_value")
        .agg(row_count("copies"))
        .groupBy(*key)
        .agg(
            F.sum("copies").alias("row_count"),
            row_count("distinct_versions"),
            money(F.expr("sum(price * copies)")).alias("total_price"),
        )
        .filter("row_count > 1")
    )


def status_values(raw: Tables) -> DataFrame:
    """Return order count and value per raw status, flagging variants that exact filters miss."""
    order_totals = (
        raw["raw_order_items"]
        .filter(has_valid_price())
        .groupBy("order_id")
        .agg(*sum_columns("price"))
    )
    normalised = normalised_status()
    is_filter_status = normalised.isin(rules.DELIVERED, *rules.CANCELLED_STATUSES)
    return (
        raw["raw_orders"]
        .join(order_totals, "order_id", "left")
        .groupBy("order_status")
        .agg(row_count("orders"), money(sum_or_zero("price")).alias("line_value"))
        .select(
            "order_status",
            normalised.alias("normalised_status"),
            "orders",
            "line_value",
            normalised.isin(*rules.KNOWN_STATUSES).alias("is_known"),
            (is_filter_status & (F.col("order_status") != normalised)).alias(
                "missed_by_filters"
            ),
        )
    )


def rejection_trend(raw: Tables) -> DataFrame:
    """Count rejected rows per source table and purchase month.

    A sustained increase suggests an upstream issue. Rows with no matching order have a null month
    and are never flagged as an increase.
    """
    orders = raw["raw_orders"].withColumn(
        "month", month_index("order_purchase_timestamp")
    )
    counts_by_order = [
        _count_rejections_by_key(
            raw["raw_order_items"], "order_items", ~has_valid_price(), "order_id"
        ),
        _count_rejections_by_key(
            raw["raw_reviews"], "reviews", ~has_valid_score(), "order_id"
        ),
    ]
    counts_with_month = [
        df.join(orders.select("order_id", "month"), "order_id", "left")
        for df in counts_by_order
    ]
    monthly_counts = (
        union_all(
            [
                _count_rejections_by_key(
                    orders, "orders", delivered_before_purchase(), "month"
                ),
                *counts_with_month,
            ]
        )
        .groupBy("source_table", "month")
        .agg(*sum_columns("raw_rows", "rejected_rows"))
    )
    return monthly_counts.select(
        "source_table", month_label(), "raw_rows", "rejected_rows", sustained_rise()
    )


def sustained_rise() -> Column:
    """Flag rows where ``rejected_rows`` rose in each recent ``month``, per ``source_table``."""
    month_window = Window.partitionBy("source_table").orderBy("month")
    counts = [
        F.zeroifnull(
            F.sum("rejected_rows").over(month_window.rangeBetween(-offset, -offset))
        )
        for offset in range(MIN_CONSECUTIVE_INCREASES + 1)
    ]
    is_increasing = F.col("month").isNotNull()
    for current, previous in zip(counts, counts[1:]):
        is_increasing &= current > previous
    return is_increasing.alias("sustained_rise")


def reconcile_payments(raw: Tables) -> DataFrame:
    """Reconcile each order's payments with the price and freight of its valid lines.

    Payments come from a separate system, so a mismatch reveals missing or duplicate lines.
    """
    charges = (
        raw["raw_order_items"]
        .filter(has_valid_price())
        .groupBy("order_id")
        .agg(F.expr("sum(price + coalesce(freight_value, 0)) AS charged"))
    )
    payments = (
        raw["raw_payments"]
        .groupBy("order_id")
        .agg(sum_or_zero("payment_value").alias("paid"))
    )
    outcome = (
        F.when(F.col("paid").isNull(), "no_payment")
        .when(F.col("charged").isNull(), "no_lines")
        .when(F.col("paid") > F.col("charged"), "paid_more")
        .when(F.col("paid") < F.col("charged"), "paid_less")
        .otherwise("matched")
    )
    return (
        charges.join(payments, "order_id", "full")
        .groupBy(outcome.alias("outcome"))
        .agg(
            row_count("orders"),
            money(sum_or_zero("charged")).alias("charged"),
            money(sum_or_zero("paid")).alias("paid"),
        )
    )


def _profile_key(df: DataFrame, key_name: str, columns: Sequence[str]) -> DataFrame:
    """Profile key uniqueness, grouping only candidate duplicates as all other rows are unique."""
    duplicate_stats = (
        find_candidate_duplicates(df, columns)
        .groupBy(*columns)
        .agg(row_count("copies"))
        .selectExpr(
            "coalesce(sum(copies - 1), 0) AS surplus_rows",
            "count_if(copies > 1) AS repeated_keys",
            "max(copies) AS most_copies",
        )
    )
    return merge_aggregates(
        [df.agg(row_count("row_count")), duplicate_stats]
    ).selectExpr(
        f"'{key_name}' AS key_name",
        "row_count",
        "row_count - surplus_rows AS distinct_keys",
        "repeated_keys",
        "coalesce(most_copies, least(row_count, 1)) AS max_rows_per_key",
        "repeated_keys = 0 AS passed",
    )


def _count_rejections_by_key(
    df: DataFrame, source_table: str, is_rejected: Column, key: str
) -> DataFrame:
    return df.groupBy(key).agg(
        F.lit(source_table).alias("source_table"),
        row_count("raw_rows"),
        F.count_if(is_rejected).alias("rejected_rows"),
    )
