"""Analyse delivery estimates. Padding them raises the on-time rate without faster delivery."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analysis.delivery import get_orders_with_estimates
from tallyhouse.functions.columns import row_count, sum_expressions, sum_columns
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.quantiles import with_percentile
from tallyhouse.period import Period, month_start, to_month_index
from tallyhouse.warehouse.model import Warehouse

ROUTE = ("seller_state", "customer_state")


def monthly_delivery_estimates(
    warehouse: Warehouse, period: Period, standard_days: int = 14
) -> DataFrame:
    """Compare each month's on-time rate with the share delivered within ``standard_days``.

    ``looks_padded`` is true if, relative to the previous calendar month, the on-time rate rose and
    the average estimate grew by at least a day while average delivery time did not improve.
    The period is expanded to whole months.
    """
    prev_month_window = Window.orderBy("month").rangeBetween(-1, -1)

    def monthly_delta(metric: str) -> Column:
        return F.col(metric) - F.max(metric).over(prev_month_window)

    metrics = {
        "avg_promised_days": "avg(promised_days)",
        "avg_delivery_days": "avg(delivery_days)",
        "on_time_rate": "avg(1 - is_late)",
        "within_standard_rate": f"avg(int(delivery_days <= {standard_days}))",
    }
    rate_and_estimate_rose = (monthly_delta("on_time_rate") > 0) & (
        monthly_delta("avg_promised_days") >= 1
    )
    looks_padded = F.coalesce(
        rate_and_estimate_rose & (monthly_delta("avg_delivery_days") >= 0), F.lit(False)
    )
    return (
        get_orders_with_estimates(warehouse, period.whole_months(earlier=1))
        .groupBy("month")
        .agg(
            row_count("orders"),
            *(F.expr(expr).alias(name) for name, expr in metrics.items()),
        )
        .withColumn("looks_padded", looks_padded)
        .filter(F.col("month") >= period.months.start)
        .select(month_label(), "orders", *metrics, "looks_padded")
    )


def backtest_route_estimates(
    warehouse: Warehouse,
    period: Period,
    target_percent: int = 90,
    holdout_months: int = 3,
    min_orders: int = 20,
) -> DataFrame:
    """Fit per-route delivery estimates on earlier months and test on the last ``holdout_months``.

    ``proposed_days`` is the target percentile of delivery time among a route's training orders.
    A route with fewer than ``min_orders`` of these falls back to the percentile for its customer
    state, or null if that state has no training orders. Only orders delivered before the holdout
    period are used for training. Both on-time rates are based on whole days.
    """
    holdout_start = (
        f"DATE '{month_start(to_month_index(period.end) - holdout_months + 1)}'"
    )
    in_holdout = f"purchase_date >= {holdout_start}"
    metrics = {
        "earlier_orders": f"if(date_add(purchase_date, delivery_days) < {holdout_start}, 1, 0)",
        "trial_orders": f"if({in_holdout}, 1, 0)",
        "promised": f"if({in_holdout}, promised_days, 0)",
        "kept": f"if({in_holdout} AND delivery_days <= promised_days, 1, 0)",
    }
    durations = (
        get_orders_with_estimates(warehouse, period, "customer_state")
        .join(_get_origin_states(warehouse, period), "order_id", "left")
        .groupBy(*ROUTE, "delivery_days")
        .agg(*sum_expressions(metrics))
    )
    for name, keys in (("state_days", ["customer_state"]), ("route_days", ROUTE)):
        durations = with_percentile(
            durations, keys, "delivery_days", "earlier_orders", target_percent, name
        )
    has_enough_orders = (
        F.sum("earlier_orders").over(Window.partitionBy(*ROUTE)) >= min_orders
    )
    proposed_days = F.when(has_enough_orders, F.col("route_days")).otherwise(
        F.col("state_days")
    )
    proposed_on_time_count = F.expr(
        "sum(trial_orders * int(delivery_days <= proposed_days)) AS would_keep"
    )
    return (
        durations.withColumn("proposed_days", proposed_days)
        .groupBy(*ROUTE, "proposed_days")
        .agg(*sum_columns(*metrics), proposed_on_time_count)
        .filter("trial_orders > 0")
        .select(
            *ROUTE,
            "earlier_orders",
            "trial_orders",
            ratio("promised", "trial_orders").alias("avg_promised_days"),
            ratio("kept", "trial_orders").alias("on_time_rate"),
            "proposed_days",
            ratio("would_keep", "trial_orders").alias("proposed_on_time_rate"),
        )
    )


def _get_origin_states(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return each order's ``seller_state``, or null unless it has exactly one known state."""
    unique_state_expr = (
        "if(min(seller_state) = max(seller_state), min(seller_state), NULL)"
    )
    lines = warehouse.described_lines(period, "seller_state")
    return lines.groupBy("order_id").agg(
        F.expr(unique_state_expr).alias("seller_state")
    )
