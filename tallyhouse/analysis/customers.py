"""Customer acquisition, retention and geography. Customers are identified per person, not order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.dates import month_index, month_label, month_start, in_period
from tallyhouse.functions.numbers import (
    assign_band,
    money,
    percentage,
    ratio,
    rounded_ratio,
    sum_or_zero,
)
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.operators.totals import column_total
from tallyhouse.period import Period
from tallyhouse.warehouse.buyers import (
    count_active_customers,
    repeat_buyer_key,
    count_repeat_customers,
)
from tallyhouse.warehouse.dimensions import CUSTOMER
from tallyhouse.warehouse.model import Warehouse

CUSTOMER_KEY = CUSTOMER.key

# Price bands keyed by inclusive lower bound.
PRICE_BANDS = {0: "under_50", 50: "50_to_100", 100: "100_to_200", 200: "from_200"}


def repeat_rates(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the lifetime and in-period share of customers with more than one order."""
    scopes = {"lifetime": in_period(None), "period": in_period(period)}
    return _count_repeat_customers(warehouse.sold_baskets(), scopes).withColumn(
        "repeat_purchase_rate_pct",
        percentage("repeat_customers", "active_customers", 2),
    )


def compute_rolling_repeat_rate(
    warehouse: Warehouse, period: Period, window_months: int = 12
) -> DataFrame:
    """Return the repeat rate over a rolling window ending in each month of the period.

    The rate increases with window length, so each row includes its window bounds.
    """
    months = period.months
    lookback = window_months - 1
    if not months:
        raise ValueError(f"the period {period} has no months")
    orders_df = warehouse.sold_baskets(period.whole_months(earlier=lookback))
    window_filters = {
        end: F.expr(f"month >= {end - lookback} AND month <= {end}") for end in months
    }
    return _count_repeat_customers(orders_df, window_filters).select(
        month_label("scope"),
        month_start(f"scope - {lookback}").alias("window_start"),
        F.last_day(month_start("scope")).alias("window_end"),
        "active_customers",
        "repeat_customers",
        _repeat_rate(),
    )


def compute_monthly_repeat_rate(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return monthly active customers, repeat customers and the within-month repeat rate."""
    return (
        warehouse.sold_baskets(period)
        .groupBy("month", CUSTOMER_KEY)
        .agg(row_count("orders"))
        .groupBy("month")
        .agg(
            row_count("active_customers"),
            F.expr("count_if(orders > 1) AS repeat_customers"),
        )
        .select(month_label(), "active_customers", "repeat_customers", _repeat_rate())
    )


def repeat_rate_by_segment(warehouse: Warehouse) -> DataFrame:
    """Return the lifetime repeat rate within each category, state and price band.

    Segments stay in small arrays, one row per order, and are only exploded for the final count.
    """
    order_segments_df = (
        warehouse.described_lines(None, "category")
        .groupBy("order_id")
        .agg(
            F.collect_set("category").alias("listed"),
            F.bool_or(F.isnull("category")).alias("has_unlisted"),
            F.collect_set(assign_band("revenue", PRICE_BANDS)).alias("price_band"),
        )
        .withColumn(
            "category", F.expr("if(has_unlisted, concat(listed, array(NULL)), listed)")
        )
    )
    return (
        warehouse.delivered_orders(None, "customer_state", "has_reordered")
        .join(order_segments_df, "order_id")
        .select(
            repeat_buyer_key(),
            "category",
            "price_band",
            F.array("customer_state").alias("state"),
        )
        .unpivot("repeat_buyer", None, "segment_type", "segments")
        .withColumn("segment", F.explode("segments"))
        .groupBy("segment_type", "segment", "repeat_buyer")
        .agg(row_count("orders"))
        .groupBy("segment_type", "segment")
        .agg(
            count_active_customers("orders").alias("active_customers"),
            count_repeat_customers("orders").alias("repeat_customers"),
        )
        .select("*", _repeat_rate())
    )


def compute_time_to_second_order(
    warehouse: Warehouse, band_days: int = 30
) -> DataFrame:
    """Count repeat customers by days to their second order, in bands starting at ``from_days``.

    The cumulative share is the fraction of repeat customers captured by a window of that length.
    """
    first_two_orders_df = top_k_per_group(
        warehouse.sold_baskets(), [CUSTOMER_KEY], 2, "purchase_date"
    )
    days_to_reorder = F.datediff(F.max("purchase_date"), F.min("purchase_date"))
    cumulative_customers = F.sum("customers").over(Window.orderBy("from_days"))
    return (
        first_two_orders_df.groupBy(CUSTOMER_KEY)
        .agg(
            row_count("orders"),
            (days_to_reorder - days_to_reorder % band_days).alias("from_days"),
        )
        .filter("orders = 2")
        .groupBy("from_days")
        .agg(row_count("customers"))
        .withColumn(
            "cumulative_share", ratio(cumulative_customers, column_total("customers"))
        )
    )


def new_and_returning(warehouse: Warehouse, period: Period) -> DataFrame:
    """Count the period's new and returning customers, based on their first delivered order."""
    return (
        warehouse.persons(
            period, {"orders": "count(revenue)"}, "revenue", "first_order_date"
        )
        .filter("orders > 0")
        .agg(*_count_new_and_returning(in_period(period, "first_order_date")))
    )


def monthly_new_and_returning(warehouse: Warehouse, period: Period) -> DataFrame:
    """Count new and returning customers per month, based on their first delivered order."""
    agg_exprs = {"months": "collect_set(if(revenue IS NULL, NULL, month))"}
    return (
        warehouse.persons(
            period.overlap(warehouse.calendar), agg_exprs, "revenue", "first_order_date"
        )
        .withColumn("month", F.explode("months"))
        .groupBy("month")
        .agg(
            *_count_new_and_returning(month_index("first_order_date") == F.col("month"))
        )
        .select(
            month_label(), "active_customers", "new_customers", "returning_customers"
        )
        .orderBy("year_month")
    )


def compute_new_customer_revenue(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return monthly revenue from customers whose first delivered order falls in that month."""
    new_customer_revenue = F.when(
        month_index("first_order_date") == F.col("month"), F.col("revenue")
    )
    return (
        warehouse.sold_lines(period, "first_order_date")
        .groupBy("month")
        .agg(
            *sum_columns("revenue"), sum_or_zero(new_customer_revenue).alias("from_new")
        )
        .select(
            month_label(),
            money("revenue").alias("revenue"),
            money("from_new").alias("new_customer_revenue"),
            ratio("from_new", "revenue").alias("new_customer_share"),
        )
    )


def revenue_by_state(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return revenue, customers and order value by the state of each customer's latest order."""
    agg_exprs = {"spent": "sum(revenue)", "orders": "count(revenue)"}
    revenue = F.sum("spent")
    return (
        warehouse.persons(period, agg_exprs, "revenue", "customer_state")
        .filter("orders > 0")
        .groupBy("customer_state")
        .agg(
            money(revenue).alias("revenue"),
            row_count("active_customers"),
            rounded_ratio(revenue, F.count("*"), 2).alias("revenue_per_customer"),
            rounded_ratio(revenue, F.sum("orders"), 2).alias("average_order_value"),
        )
        .orderBy(F.desc("revenue"), "customer_state")
    )


def compute_cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Return monthly retention and revenue for cohorts defined by first purchase month.

    Pre-aggregating by customer and month keeps window partitions small, even for frequent buyers.
    """
    customer_months_df = (
        warehouse.delivered_orders(None, "revenue")
        .groupBy(CUSTOMER_KEY, "month")
        .agg(*sum_columns("revenue"))
        .withColumn("cohort", F.expr(f"min(month) OVER (PARTITION BY {CUSTOMER_KEY})"))
    )
    # Every cohort member has a delivered order in the first month, even if that order has no lines.
    cohort_size = F.expr("max(persons) OVER (PARTITION BY cohort)")
    return (
        customer_months_df.groupBy(
            "cohort", (F.col("month") - F.col("cohort")).alias("months_since")
        )
        .agg(
            row_count("persons"),
            F.count("revenue").alias("active_customers"),
            *sum_columns("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .filter("active_customers > 0")
        .select(
            month_label("cohort", "cohort_month"),
            "months_since",
            "cohort_size",
            "active_customers",
            money("revenue").alias("revenue"),
            ratio("active_customers", "cohort_size").alias("retention_rate"),
        )
    )


def _repeat_rate() -> Column:
    return ratio("repeat_customers", "active_customers").alias("repeat_purchase_rate")


def _count_new_and_returning(is_new: Column) -> list[Column]:
    return [
        row_count("active_customers"),
        F.count_if(is_new).alias("new_customers"),
        (F.count("*") - F.count_if(is_new)).alias("returning_customers"),
    ]


def _count_repeat_customers(
    orders_df: DataFrame, scopes: Mapping[str | int, Column]
) -> DataFrame:
    """Count active and repeat customers per scope. Scopes may overlap, and empty ones get a row.

    Using one count column per scope shuffles each customer once instead of once per scope.
    """
    count_cols = {scope: f"orders_{scope}" for scope in scopes}
    order_counts_df = orders_df.groupBy(CUSTOMER_KEY).agg(
        *(
            F.count_if(predicate).alias(count_cols[scope])
            for scope, predicate in scopes.items()
        )
    )
    scope_structs = [
        F.struct(
            F.lit(scope).alias("scope"),
            F.expr(f"count_if({count_col} > 0) AS active_customers"),
            F.expr(f"count_if({count_col} > 1) AS repeat_customers"),
        )
        for scope, count_col in count_cols.items()
    ]
    return order_counts_df.agg(F.array(*scope_structs).alias("scopes")).select(
        F.inline("scopes")
    )
