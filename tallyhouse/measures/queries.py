"""Measure queries over every saved selection in a directory's ``report_selections`` table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money
from tallyhouse.measures.catalog import MEASURES, Measure
from tallyhouse.measures.evaluation import evaluate
from tallyhouse.measures.selection import SLICERS, SavedSelections
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.period import Period
from tallyhouse.rules import CALENDAR
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import get_output_area, temp_workspace
from tallyhouse.warehouse.dimensions import CUSTOMER_HISTORY
from tallyhouse.warehouse.model import Warehouse, open_warehouse

REVENUE = MEASURES["total_revenue"].named("revenue")


def measures_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units sold, order count, average order value and freight ratio."""
    measures = [
        "total_revenue",
        "units_sold",
        "total_orders",
        "average_order_value",
        "freight_cost_ratio",
    ]
    return evaluate(*_load_inputs(spark, data_dir), measures)


def measures_period_shift(
    spark: SparkSession, data_dir: str, calendar: Period = CALENDAR
) -> DataFrame:
    """Compare revenue within the calendar to the same dates a month and a year earlier."""
    measures = [
        replace(MEASURES["total_revenue"], inputs=("calendar_revenue",)),
        "revenue_previous_month",
        "revenue_previous_year",
        MEASURES["revenue_mom_change"].named("mom_change"),
        MEASURES["revenue_yoy_change"].named("yoy_change"),
        MEASURES["revenue_mom_change_material"].named("mom_change_material"),
    ]
    return evaluate(*_load_inputs(spark, data_dir, calendar), measures)


def measures_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of revenue across all categories and flag the top eight."""
    measures = [REVENUE, MEASURES["category_revenue_share"].named("revenue_share")]
    shares = evaluate(*_load_inputs(spark, data_dir), measures, ["category"])
    rank_window = Window.partitionBy("selection_id").orderBy(
        F.desc("revenue"), F.asc_nulls_last("category")
    )
    return shares.withColumn("in_top_8", F.row_number().over(rank_window) <= 8)


def measures_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, returning and repeat customers, with orders and revenue per customer."""
    measures = [
        "active_customers",
        "new_customers",
        "returning_customers",
        "repeat_customers",
        "repeat_purchase_rate",
        "orders_per_customer",
        "revenue_per_customer",
    ]
    return evaluate(*_load_inputs(spark, data_dir), measures)


def measures_seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seller count and the top ten sellers' revenue and revenue share."""
    measures = [
        "total_sellers",
        Measure(
            "top_10_revenue",
            "The ten largest sellers.",
            money,
            ("largest_sellers_revenue",),
        ),
        MEASURES["top_10_seller_share"].named("top_10_share"),
    ]
    return evaluate(*_load_inputs(spark, data_dir), measures)


def measures_seller_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count, score and coverage for orders with selected lines."""
    measures = [
        "seller_review_count",
        "avg_seller_review_score",
        "reviewed_orders",
        "review_coverage",
    ]
    return evaluate(*_load_inputs(spark, data_dir), measures)


def measures_seller_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery time, late rate and cancellation rate for orders with selected lines."""
    measures = [
        "avg_seller_delivery_days",
        "seller_late_rate",
        "seller_cancellation_rate",
    ]
    return evaluate(*_load_inputs(spark, data_dir), measures)


def measures_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-level delivery and cancellation measures, flagging ignored filters."""
    measures = [
        "average_delivery_days",
        MEASURES["on_time_delivery_rate"].named("on_time_rate"),
        MEASURES["late_delivery_rate"].named("late_rate"),
        "cancellation_rate",
    ]
    return evaluate(*_load_inputs(spark, data_dir), measures, strict=False)


def measures_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-level review scores and the on-time vs. late gap, flagging ignored filters."""
    measures = [
        "average_review_score",
        "avg_score_on_time",
        "avg_score_late",
        "review_gap",
    ]
    return evaluate(*_load_inputs(spark, data_dir), measures, strict=False)


def top_states_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer states by revenue, with active customers and order value."""
    measures = [REVENUE, "active_customers", "average_order_value"]
    states = evaluate(*_load_inputs(spark, data_dir), measures, ["customer_state"])
    sort_order = F.desc("revenue"), F.asc_nulls_last("customer_state")
    ranked = top_k_per_group(states, ["selection_id"], 10, *sort_order)
    return ranked.select(*states.columns[:2], "position", *states.columns[2:])


def measures_all_by_any_grouping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("customer_state",),
    calendar: Period | None = None,
) -> DataFrame:
    """Write and return measures for any grouping, with totals. Defaults to all 35 by state.

    For raw tables, the calendar covers ``calendar`` if given, otherwise all selected dates.
    """
    warehouse, selections = _load_inputs(spark, data_dir)
    selections = selections.fitted_to(warehouse)
    warehouse = open_warehouse(spark, data_dir, calendar or selections.period)
    attributes = [*SLICERS, *by, *CUSTOMER_HISTORY]
    with temp_workspace(spark) as workspace:
        prejoined = warehouse.prejoined(
            workspace, selections.period, attributes, attributes
        )
        result = evaluate(
            prejoined, selections, measures, by, totals=True, strict=False
        )
        return (
            get_output_area(spark, output_dir)
            .area("summaries")
            .replace("measures", result)
        )


def _load_inputs(
    spark: SparkSession, data_dir: str, calendar: Period = CALENDAR
) -> tuple[Warehouse, SavedSelections]:
    selections = read_raw(spark, data_dir)["report_selections"]
    return open_warehouse(spark, data_dir, calendar), SavedSelections(selections)
