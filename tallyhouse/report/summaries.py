"""Precomputed aggregates that serve slicer changes without rescanning the fact tables."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.numbers import money
from tallyhouse.period import Period, to_month_index
from tallyhouse.warehouse.buyers import count_active_customers, repeat_buyer_key
from tallyhouse.warehouse.dimensions import CUSTOMER
from tallyhouse.warehouse.model import Warehouse

# A sketch keeps 2**14 hashes, at most 128 KB. It is exact up to that many distinct customers,
# and has a standard error of 0.8% above that.
SKETCH_SIZE_LOG2 = 14

# Additive order counters. Each is 1 on exactly one basket per order and value of its columns.
ORDER_COUNTERS = {
    "once_per_order": (),
    "once_per_category": ("category",),
    "once_per_seller_state": ("seller_state",),
}


def build_cube(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute revenue, units and exact distinct orders and customers for all 16 grouping sets.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: month (8), category (4), customer state
    (2) and seller state (1). A plain cube with two distinct counts would shuffle each line 48
    times. Instead, order and one-time buyer counts are made additive first, so only partial sums
    and repeat buyers are expanded. Each customer has one state, so that is rolled up last.
    """
    buyer_cols = ["repeat_buyer", "customer_state"]
    cube_cols = ["month", "category", "seller_state"]
    base_agg = (
        _build_baskets_with_counters(warehouse, period)
        .join(
            warehouse.delivered_orders(period, "customer_state", "has_reordered"),
            "order_id",
        )
        .groupBy(repeat_buyer_key(), "customer_state", *cube_cols)
        .agg(*sum_columns("revenue", "units", *ORDER_COUNTERS), row_count("baskets"))
    )
    all_categories = F.grouping("category") == 1
    all_sellers = F.grouping("seller_state") == 1
    order_count = (
        F.when(all_categories & all_sellers, F.sum("once_per_order"))
        .when(all_sellers, F.sum("once_per_category"))
        .when(all_categories, F.sum("once_per_seller_state"))
        .otherwise(F.sum("baskets"))
    )
    buyer_cube = _partial_cube(base_agg, buyer_cols, cube_cols).agg(
        *sum_columns("revenue", "units"),
        order_count.alias("orders"),
        F.expr(
            "8 * grouping(month) + 4 * grouping(category) + grouping(seller_state) AS bits"
        ),
    )
    cube = _partial_cube(buyer_cube, [*cube_cols, "bits"], ["customer_state"]).agg(
        *sum_columns("revenue", "units", "orders"),
        count_active_customers("orders").alias("active_customers"),
        F.expr("2 * grouping(customer_state) + bits AS rolled_up"),
    )
    return cube.select(
        "rolled_up",
        month_label(),
        "category",
        "customer_state",
        "seller_state",
        money("revenue").alias("revenue"),
        F.col("units").alias("units_sold"),
        "orders",
        "active_customers",
    )


def build_monthly_customer_sketches(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute exact revenue and a mergeable customer sketch per ``month`` index.

    A theta sketch keeps the smallest hashes, so it does not depend on row order.
    """
    customers = F.theta_sketch_agg(CUSTOMER.key, SKETCH_SIZE_LOG2).alias("customers")
    return (
        warehouse.sold_baskets(period)
        .groupBy("month")
        .agg(*sum_columns("revenue"), customers)
    )


def estimate_customers_by_month_range(sketches: DataFrame, period: Period) -> DataFrame:
    """Return revenue and estimated active customers for each contiguous month range with sales."""
    first_month = F.lit(to_month_index(period.start))
    last_month = F.lit(to_month_index(period.end))
    customer_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("customers", SKETCH_SIZE_LOG2)
    )
    return (
        sketches.filter(F.col("month").between(first_month, last_month))
        .withColumn("opens", F.explode(F.sequence(first_month, "month")))
        .withColumn("closes", F.explode(F.sequence("month", last_month)))
        .groupBy(
            month_label("opens", "first_month"), month_label("closes", "last_month")
        )
        .agg(
            money(F.sum("revenue")).alias("revenue"),
            customer_estimate.alias("active_customers"),
        )
    )


def _build_baskets_with_counters(warehouse: Warehouse, period: Period) -> DataFrame:
    """Aggregate lines into baskets by order, category and seller state, adding ``ORDER_COUNTERS``.

    Even an order with many lines has few baskets, so the window partitions stay small.
    """
    dims = ["category", "seller_state"]
    baskets = (
        warehouse.described_lines(period, *dims)
        .groupBy("order_id", *dims)
        .agg(*sum_columns("revenue", "units"))
    )
    for name, partition_cols in ORDER_COUNTERS.items():
        row_num = F.row_number().over(
            Window.partitionBy("order_id", *partition_cols).orderBy(*dims)
        )
        baskets = baskets.withColumn(name, (row_num == 1).cast("int"))
    return baskets


def _partial_cube(
    df: DataFrame, group_cols: list[str], cube_cols: list[str]
) -> GroupedData:
    """Group by ``group_cols`` together with every subset of ``cube_cols``."""
    subsets = (
        subset
        for size in range(len(cube_cols) + 1)
        for subset in combinations(cube_cols, size)
    )
    return df.groupingSets(
        [[*group_cols, *subset] for subset in subsets], *group_cols, *cube_cols
    )
