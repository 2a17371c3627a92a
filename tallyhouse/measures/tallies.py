"""Aggregations that compute the base metrics for measures.

Each aggregation is one pass over the warehouse that produces a few named metrics per cell.
Measures are only arithmetic on those metrics, so any number of them can share a pass.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_expressions, sum_columns
from tallyhouse.functions.dates import month_index
from tallyhouse.measures.cells import Cells
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.period import Period
from tallyhouse.rules import CONCENTRATION_SELLERS
from tallyhouse.warehouse.buyers import (
    count_active_customers,
    repeat_buyer_key,
    count_repeat_customers,
)
from tallyhouse.warehouse.dimensions import (
    AMOUNTS,
    CUSTOMER_HISTORY,
    DATE,
    LINE_COLUMNS,
    PRODUCT,
    REVIEW_TOTALS,
    SELLER,
)
from tallyhouse.warehouse.figures import BASKET_METRICS, ORDER_METRICS, REVIEW_METRICS
from tallyhouse.warehouse.reviews import aggregate_review_totals, join_review_bundles

# Revenue metrics for period-over-period comparisons, mapped to their lookback in months.
MONTH_SHIFTS = {"calendar_revenue": 0, "month_ago_revenue": 1}
YEAR_SHIFTS = MONTH_SHIFTS | {"year_ago_revenue": 12}

# Metrics over orders containing the selected lines, and over whole orders regardless of lines.
COVERAGE_METRICS = BASKET_METRICS | {
    "reviewed_orders": REVIEW_METRICS["reviewed_orders"]
}
ORDER_LEVEL_METRICS = {f"whole_{name}": value for name, value in ORDER_METRICS.items()}
ORDER_LEVEL_REVIEW_METRICS = ORDER_LEVEL_METRICS | {
    f"whole_{name}": value for name, value in REVIEW_METRICS.items()
}


def _aggregate_by_cell(
    cells: Cells, df: DataFrame, metrics: Mapping[str, str]
) -> DataFrame:
    return cells.place(df).groupBy(*cells.keys).agg(*sum_expressions(metrics))


def _aggregate_sales(cells: Cells) -> DataFrame:
    return _aggregate_by_cell(cells, cells.sales(), {name: name for name in AMOUNTS})


def _aggregate_all_products_revenue(cells: Cells) -> DataFrame:
    return _aggregate_by_cell(cells, cells.sales(), {"all_products_revenue": "revenue"})


def _aggregate_order_outcomes(cells: Cells) -> DataFrame:
    return _aggregate_by_cell(cells, cells.held_orders(), BASKET_METRICS)


def _aggregate_review_coverage(cells: Cells) -> DataFrame:
    return _aggregate_by_cell(
        cells, cells.held_orders(*REVIEW_TOTALS), COVERAGE_METRICS
    )


def _aggregate_seller_reviews(cells: Cells) -> DataFrame:
    order_reviews = join_review_bundles(
        cells.held_orders(), cells.warehouse.review_bundles(cells.selection.period)
    )
    return aggregate_review_totals(
        cells.place(order_reviews), cells.keys, COVERAGE_METRICS
    )


def _aggregate_order_level_metrics(cells: Cells) -> DataFrame:
    return _aggregate_by_cell(cells, cells.orders(), ORDER_LEVEL_METRICS)


def _aggregate_order_level_reviews(cells: Cells) -> DataFrame:
    return _aggregate_by_cell(
        cells, cells.orders(*REVIEW_TOTALS), ORDER_LEVEL_REVIEW_METRICS
    )


def _aggregate_customers(cells: Cells) -> DataFrame:
    orders = cells.place(cells.held_orders(*CUSTOMER_HISTORY))
    return (
        _with_first_day(cells, orders)
        .groupBy(
            *cells.keys,
            repeat_buyer_key(),
            F.expr("first_order_date >= first_day AS is_new"),
        )
        .agg(*sum_expressions(BASKET_METRICS))
        .groupBy(*cells.keys)
        .agg(
            *sum_columns(*BASKET_METRICS),
            count_active_customers("delivered_orders").alias("active_persons"),
            count_active_customers("delivered_orders", "is_new").alias("new_persons"),
            count_repeat_customers("delivered_orders").alias("repeat_persons"),
        )
    )


def _with_first_day(cells: Cells, df: DataFrame) -> DataFrame:
    """Add each cell's ``first_day``: the earliest selected date in its month, quarter, etc."""
    if set(cells.grouped).isdisjoint(DATE.columns):
        return df.withColumn("first_day", F.col("start_date"))
    date_cells = cells.ignoring(
        [name for name in cells.attributes if name not in DATE.columns]
    )
    date_dim = cells.warehouse.dimension(DATE, *DATE.attributes)
    first_days = (
        date_cells.place(date_dim.withColumn("month", month_index(DATE.key)))
        .filter(date_cells.is_split_by(DATE.columns))
        .groupBy(*date_cells.keys)
        .agg(F.min(DATE.key).alias("first_day"))
    )
    return lookup_join(df, first_days, date_cells.keys).withColumn(
        "first_day", F.coalesce("first_day", "start_date")
    )


def _aggregate_seller_revenue(cells: Cells) -> DataFrame:
    sales = cells.place(cells.sales(SELLER.key))
    return sales.groupBy(*cells.keys, SELLER.key).agg(*sum_columns("revenue"))


def _count_sellers(cells: Cells) -> DataFrame:
    return (
        _aggregate_seller_revenue(cells)
        .groupBy(*cells.keys)
        .agg(F.count("revenue").alias("sellers"))
    )


def _aggregate_top_sellers_revenue(cells: Cells) -> DataFrame:
    sellers = _aggregate_seller_revenue(cells)
    top_sellers = top_k_per_group(
        sellers, cells.keys, CONCENTRATION_SELLERS, F.desc("revenue")
    )
    return top_sellers.groupBy(*cells.keys).agg(
        F.sum("revenue").alias("largest_sellers_revenue")
    )


def _aggregate_all_sellers_revenue(cells: Cells) -> DataFrame:
    return _aggregate_by_cell(
        cells, cells.sales(SELLER.key), {"all_sellers_revenue": "revenue"}
    )


def _aggregate_shifted_revenue(shifts: Mapping[str, int], cells: Cells) -> DataFrame:
    """Sum revenue within the calendar for the selected date range and each lookback offset.

    Both bounds of the range shift back to the same day of the month. A range ending on a month end
    extends to the end of the earlier month only in cells grouped by month, quarter, etc.
    """
    warehouse = cells.warehouse
    period = cells.selection.period
    scan_period = warehouse.calendar
    if period is not None:
        scan_period = scan_period.overlap(
            Period(period.shifted(-max(shifts.values())).start, period.end)
        )
    non_date_columns = [name for name in cells.attributes if name not in DATE.columns]
    daily_revenue = (
        warehouse.sold_lines(scan_period, *non_date_columns)
        .groupBy(F.col("purchase_date").alias("sold_on"), *non_date_columns)
        .agg(*sum_columns("revenue"))
    )
    shifted_revenue = (
        cells.keep_lines(daily_revenue)
        .withColumn("back", F.explode(F.lit(list(shifts.values()))))
        .withColumn("month", month_index("sold_on") + F.col("back"))
    )
    start = F.expr("add_months(start_date, -back)")
    end = F.expr("add_months(end_date, -back)")
    extended_end = F.when(
        F.expr("end_date = last_day(end_date)"), F.last_day(end)
    ).otherwise(end)
    filtered_revenue = cells.keep_orders(
        shifted_revenue, F.col("sold_on").between(start, extended_end)
    ).withColumn(DATE.key, F.expr("greatest(add_months(sold_on, back), start_date)"))
    metrics = {
        name: f"if(back = {offset}, revenue, NULL)" for name, offset in shifts.items()
    }
    return (
        cells.label(warehouse.describe(filtered_revenue, cells.attributes))
        .filter(cells.is_split_by(DATE.columns) | (F.col("sold_on") <= end))
        .groupBy(*cells.keys)
        .agg(*sum_expressions(metrics))
    )


@dataclass(frozen=True, eq=False)
class Aggregation:
    """A pass over the warehouse, its metrics, and the filter and grouping columns it ignores."""

    compute: Callable[[Cells], DataFrame]
    figures: Collection[str]
    blind_to: tuple[str, ...] = ()


SALES_AGGREGATION = Aggregation(_aggregate_sales, AMOUNTS)

# Aggregations that produce the same metric are listed cheapest first.
AGGREGATIONS = (
    SALES_AGGREGATION,
    Aggregation(_aggregate_order_outcomes, BASKET_METRICS),
    Aggregation(_aggregate_review_coverage, COVERAGE_METRICS),
    Aggregation(
        _aggregate_customers,
        (*BASKET_METRICS, "active_persons", "new_persons", "repeat_persons"),
    ),
    Aggregation(
        _aggregate_seller_reviews, (*COVERAGE_METRICS, *REVIEW_TOTALS, "review_count")
    ),
    Aggregation(_count_sellers, ("sellers",)),
    Aggregation(
        _aggregate_top_sellers_revenue, ("largest_sellers_revenue",), (SELLER.key,)
    ),
    Aggregation(
        _aggregate_all_sellers_revenue, ("all_sellers_revenue",), SELLER.columns
    ),
    Aggregation(
        _aggregate_all_products_revenue, ("all_products_revenue",), PRODUCT.columns
    ),
    Aggregation(partial(_aggregate_shifted_revenue, MONTH_SHIFTS), MONTH_SHIFTS),
    Aggregation(partial(_aggregate_shifted_revenue, YEAR_SHIFTS), YEAR_SHIFTS),
    Aggregation(_aggregate_order_level_metrics, ORDER_LEVEL_METRICS, LINE_COLUMNS),
    Aggregation(
        _aggregate_order_level_reviews, ORDER_LEVEL_REVIEW_METRICS, LINE_COLUMNS
    ),
)


def plan_aggregations(metrics: Collection[str]) -> dict[Aggregation, list[str]]:
    """Return the aggregations to run, each mapped to the metrics it should provide.

    A more expensive aggregation runs only if a metric is unavailable from any cheaper one. It then
    provides as many of the remaining metrics as it can.
    """
    missing = list(dict.fromkeys(metrics))
    plan = {}
    for index, aggregation in reversed(list(enumerate(AGGREGATIONS))):
        cheaper_metrics = {
            name for other in AGGREGATIONS[:index] for name in other.figures
        }
        provided_metrics = [name for name in missing if name in aggregation.figures]
        if not cheaper_metrics.issuperset(provided_metrics):
            plan[aggregation] = provided_metrics
            missing = [name for name in missing if name not in provided_metrics]
    if missing:
        raise ValueError(f"no tally yields {', '.join(missing)}")
    return plan
