"""Revenue and order value trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.dates import month_index, month_label, in_period
from tallyhouse.functions.numbers import (
    money,
    percentage,
    ratio,
    relative_change,
    rounded_ratio,
    sum_or_zero,
)
from tallyhouse.functions.orders import is_delivered
from tallyhouse.functions.orders import is_delivered
from tallyhouse.operators.quantiles import exact_median
from tallyhouse.operators.sieve import nullify_unmatched_keys
from tallyhouse.operators.totals import with_total_rows
from tallyhouse.period import Period
from tallyhouse.warehouse.buyers import count_active_customers, repeat_buyer_key
from tallyhouse.warehouse.dimensions import AMOUNTS, CUSTOMER, CUSTOMER_HISTORY
from tallyhouse.warehouse.model import Warehouse

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def headline(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return revenue, units, orders, order value and active customers, all-time and for the period.

    Aggregating lines to orders and then to customers replaces both distinct counts with plain
    counts. Both scopes are computed in a single pass.
    """
    scopes = {"full_history": in_period(None), "period": in_period(period)}
    customer_aggs, scope_structs = [], []
    for scope, in_scope in scopes.items():
        revenue = f"{scope}_revenue"
        units = f"{scope}_units"
        orders = f"{scope}_orders"
        customer_aggs += [
            F.sum(F.when(in_scope, F.col("revenue"))).alias(revenue),
            F.sum(F.when(in_scope, F.col("units"))).alias(units),
            F.count_if(in_scope).alias(orders),
        ]
        scope_structs.append(
            F.struct(
                F.lit(scope).alias("scope"),
                money(F.sum(revenue)).alias("total_revenue"),
                sum_or_zero(units).alias("units_sold"),
                sum_or_zero(orders).alias("total_orders"),
                rounded_ratio(F.sum(revenue), F.sum(orders), 2).alias(
                    "average_order_value"
                ),
                F.count_if(F.col(orders) > 0).alias("active_customers"),
            )
        )
    customers = (
        warehouse.sold_baskets().groupBy("customer_unique_id").agg(*customer_aggs)
    )
    return customers.agg(F.array(*scope_structs).alias("scopes")).select(
        F.inline("scopes")
    )


def compute_monthly_sales(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    """Return ``revenue``, ``orders`` and the first sale date per ``month`` index with sales."""
    return (
        warehouse.sold_lines(period)
        .groupBy("month")
        .agg(
            money(F.sum("revenue")).alias("revenue"),
            warehouse.order_count(period).alias("orders"),
            F.min("purchase_date").alias("first_sale"),
        )
    )


def compute_monthly_activity(warehouse: Warehouse) -> DataFrame:
    """Return monthly order and line counts (any status), revenue, and active and new customers.

    ``in_trend`` is false for the first month, when every customer is new, and for an incomplete
    last month. Only repeat customers are looked up; all others are new in the month of their
    only sale.
    """
    delivered_revenue = F.when(is_delivered(), F.col("revenue"))
    repeat_customers = warehouse.dimension(CUSTOMER, *CUSTOMER_HISTORY).filter(
        "has_reordered"
    )
    is_new = ~F.col("has_reordered") | (
        month_index("first_order_date") == F.col("month")
    )
    in_trend_sql = (
        "month > min(month) OVER () AND max(latest) OVER () >= last_day(latest)"
    )
    return (
        nullify_unmatched_keys(
            warehouse.orders(None, *AMOUNTS), repeat_customers, CUSTOMER.key
        )
        .groupBy("month", CUSTOMER.key)
        .agg(
            row_count("orders"),
            *sum_columns("units"),
            F.sum(delivered_revenue).alias("revenue"),
            F.count(delivered_revenue).alias("sales"),
            F.max("purchase_date").alias("latest"),
        )
        .join(repeat_customers, CUSTOMER.key, "left")
        .fillna({"has_reordered": False})
        .select(
            "*", repeat_buyer_key(), (is_new & F.isnotnull("month")).alias("is_new")
        )
        .groupBy("month")
        .agg(
            *sum_columns("orders"),
            sum_or_zero("units").alias("lines"),
            money(sum_or_zero("revenue")).alias("revenue"),
            count_active_customers("sales").alias("active_customers"),
            count_active_customers("sales", "is_new").alias("new_customers"),
            F.max("latest").alias("latest"),
        )
        .select(month_label(), "*", F.expr(in_trend_sql).alias("in_trend"))
        .drop("month", "latest")
    )


def monthly_trend(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compare each month in the period with the most recent earlier month that had sales.

    Changes are computed before the period filter, so its first month also has one. Months are
    always aggregated in full, and are included if their first sale falls within the period.
    """
    prev_revenue = F.lag("revenue").over(Window.orderBy("month"))
    return (
        compute_monthly_sales(warehouse, warehouse.calendar)
        .withColumn(
            "revenue_mom_pct", percentage(F.col("revenue") - prev_revenue, prev_revenue)
        )
        .filter(in_period(period, "first_sale"))
        .select(
            month_label(),
            "revenue",
            "orders",
            rounded_ratio("revenue", "orders", 2).alias("average_order_value"),
            "revenue_mom_pct",
        )
        .orderBy("year_month")
    )


def compute_calendar_trend(warehouse: Warehouse) -> DataFrame:
    """Return month-over-month and year-over-year revenue changes for each complete month.

    A month is complete once an order of any status has been placed on or after its last day.
    """
    delivered_revenue = F.when(
        is_delivered() & in_period(warehouse.calendar), F.col("revenue")
    )
    return (
        warehouse.orders(None, "revenue")
        .groupBy("month")
        .agg(
            money(F.sum(delivered_revenue)).alias("revenue"),
            F.count(delivered_revenue).alias("orders"),
            F.max("purchase_date").alias("last_purchase"),
        )
        .withColumn("mom_change", relative_change("revenue", _lag_months("revenue", 1)))
        .withColumn(
            "yoy_change", relative_change("revenue", _lag_months("revenue", 12))
        )
        .withColumn(
            "is_complete",
            F.expr("max(last_purchase) OVER () >= last_day(last_purchase)"),
        )
        .filter("is_complete AND orders > 0")
        .select(month_label(), "revenue", "orders", "mom_change", "yoy_change")
    )


def compute_daily_rate_trend(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return monthly changes in revenue and in revenue per day, which adjusts for month length."""
    return (
        compute_monthly_sales(warehouse, period.whole_months(earlier=1))
        .withColumn("days", F.dayofmonth(F.last_day("first_sale")))
        .withColumn("revenue_per_day", ratio("revenue", "days"))
        .withColumn("mom_change", relative_change("revenue", _lag_months("revenue", 1)))
        .withColumn(
            "mom_change_per_day",
            relative_change("revenue_per_day", _lag_months("revenue_per_day", 1)),
        )
        .filter(F.col("month") >= period.months.start)
        .select(
            month_label(),
            "days",
            "revenue",
            "revenue_per_day",
            "mom_change",
            "mom_change_per_day",
        )
    )


def decompose_revenue_growth(warehouse: Warehouse, period: Period) -> DataFrame:
    """Decompose each month's revenue change into order volume and order value effects.

    The volume effect is the change in orders times the previous month's average order value; the
    value effect is the remainder. Both are null if the previous month had no sales.
    """
    prev_revenue = _lag_months("revenue", 1)
    prev_orders = _lag_months("orders", 1)
    order_delta = (F.col("orders") - prev_orders).cast("decimal(13,0)")
    return (
        compute_monthly_sales(warehouse, period.whole_months(earlier=1))
        .withColumn("revenue_change", money(F.col("revenue") - prev_revenue))
        .withColumn(
            "volume_effect", rounded_ratio(order_delta * prev_revenue, prev_orders, 2)
        )
        .filter(F.col("month") >= period.months.start)
        .select(
            month_label(),
            "revenue",
            "orders",
            "revenue_change",
            "volume_effect",
            money(F.col("revenue_change") - F.col("volume_effect")).alias(
                "value_effect"
            ),
        )
    )


def compute_growth_by_state(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return month-over-month revenue growth by customer state.

    A state whose sales drop to zero still gets a row, so a month's changes sum to the total change.
    """
    months = period.months
    monthly_revenue = (
        warehouse.sold_lines(period.whole_months(earlier=1), "customer_state")
        .groupBy("customer_state", "month")
        .agg(*sum_columns("revenue"))
    )
    return (
        monthly_revenue.withColumn("lag", F.explode(F.lit([0, 1])))
        .withColumn("month", F.col("month") + F.col("lag"))
        .filter(F.col("month").between(months.start, months.stop - 1))
        .groupBy("customer_state", month_label())
        .agg(
            money(F.expr("sum(if(lag = 0, revenue, 0))")).alias("revenue"),
            money(F.expr("sum(if(lag = 1, revenue, 0))")).alias("previous_revenue"),
        )
        .withColumn(
            "revenue_change", money(F.col("revenue") - F.col("previous_revenue"))
        )
        .withColumn("growth_rate", ratio("revenue_change", "previous_revenue"))
    )


def compute_median_order_value(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the exact median and the outlier-sensitive mean order value, by month and overall."""
    orders = with_total_rows(warehouse.sold_baskets(period), "month")
    return exact_median(orders, ["month"], "revenue").select(
        F.coalesce(month_label(), F.lit("all")).alias("year_month"),
        F.col("count").alias("orders"),
        ratio("total", "count").alias("average_order_value"),
        F.col("median").alias("median_order_value"),
    )


def compute_order_value_percentiles(
    warehouse: Warehouse, period: Period, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return approximate order value percentiles by customer state and overall.

    Each task summarises its orders in a small quantile sketch, so large states do not cause skew.
    """
    orders = with_total_rows(
        warehouse.sold_baskets(period, "customer_state"), "customer_state"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(money("revenue"), fractions, QUANTILE_ACCURACY)
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    return (
        orders.groupBy("is_total", "customer_state")
        .agg(row_count("orders"), percentile_map.alias("estimates"))
        .select("*", F.explode("estimates").alias("percentile", "order_value"))
        .select("is_total", "customer_state", "percentile", "orders", "order_value")
    )


def _lag_months(column: str, months: int) -> Column:
    """Lag a column by calendar months. The unpartitioned window holds only one row per month."""
    return F.max(column).over(Window.orderBy("month").rangeBetween(-months, -months))
