"""Completeness and consistency issues in the warehouse that report users should know about."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.analysis import delivery
from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.numbers import money, sum_or_zero
from tallyhouse.sources.lazy import Tables
from tallyhouse.warehouse.model import Warehouse
from tallyhouse.warehouse.staging import categorise_products


def month_completeness(warehouse: Warehouse) -> DataFrame:
    """Profile each month from first to last purchase to reveal empty, sparse and partial months."""
    next_month = F.lead("month").over(Window.orderBy("month"))
    monthly_stats = (
        warehouse.orders()
        .groupBy("month")
        .agg(
            row_count("orders"),
            F.expr("bit_count(bit_or(shiftleft(1L, day(purchase_date)))) AS days"),
            F.min("purchase_date").alias("first_day"),
            F.max("purchase_date").alias("last_day"),
        )
        .withColumn("next_month", next_month)
    )
    # Fill gaps by exploding each month with orders into itself and the empty months that follow.
    exploded_month = F.expr("explode(sequence(month, coalesce(next_month - 1, month)))")
    has_orders = F.col("shown") == F.col("month")
    return monthly_stats.withColumn("shown", exploded_month).select(
        month_label("shown"),
        F.when(has_orders, F.col("orders")).otherwise(0).alias("orders"),
        F.when(has_orders, F.col("days")).otherwise(0).alias("days_with_orders"),
        F.when(has_orders, F.col("first_day")).alias("first_purchase_date"),
        F.when(has_orders, F.col("last_day")).alias("last_purchase_date"),
        F.expr("next_month IS NULL AND last_day < last_day(last_day) AS is_partial"),
    )


def coverage_by_month(warehouse: Warehouse) -> DataFrame:
    """Compare review coverage per purchase month with the baseline to detect bad review exports."""
    return delivery.compute_review_coverage(warehouse, "month").select(
        month_label(),
        "delivered",
        "reviewed",
        "coverage_pct",
        (F.col("coverage_pct") < rules.COVERAGE_BASELINE_PCT).alias("below_baseline"),
    )


def category_gaps(raw: Tables, warehouse: Warehouse) -> DataFrame:
    """Return product count and revenue per category, marked translated, untranslated or missing."""
    sales = (
        warehouse.sold_lines(None, "product_id")
        .groupBy("product_id")
        .agg(*sum_columns("revenue"))
    )
    return (
        categorise_products(raw["raw_products"], raw["raw_translation"])
        .join(sales, "product_id", "left")
        .groupBy("kind", "category")
        .agg(
            row_count("products"),
            F.count("revenue").alias("products_sold"),
            money(sum_or_zero("revenue")).alias("revenue"),
        )
    )


def location_conflicts(staged: Tables) -> DataFrame:
    """Count customers, order-level IDs and out-of-state orders by each customer's latest state."""
    orders_by_customer_id = (
        staged["orders"]
        .groupBy("customer_id")
        .agg(
            row_count("orders"),
            F.max(F.struct("purchase_date", "order_id")).alias("latest"),
        )
    )
    customer_states = (
        orders_by_customer_id.join(staged["customers"], "customer_id")
        .groupBy("customer_unique_id", "customer_state")
        .agg(
            *sum_columns("orders"),
            row_count("customer_ids"),
            F.max("latest").alias("latest"),
        )
    )
    unique_customers = customer_states.groupBy("customer_unique_id").agg(
        *sum_columns("orders", "customer_ids"),
        row_count("states"),
        F.max_by(F.struct("customer_state", "orders"), "latest").alias("home"),
    )
    return unique_customers.groupBy("home.customer_state").agg(
        row_count("persons"),
        *sum_columns("customer_ids"),
        F.expr("count_if(states > 1) AS persons_with_conflict"),
        F.expr("sum(orders - home.orders) AS orders_reassigned"),
    )
