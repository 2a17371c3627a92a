"""Entry points for building individual visuals and summary tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.measures.selection import DEFAULT_SELECTION, Selection
from tallyhouse.period import Period
from tallyhouse.report import pages, summaries
from tallyhouse.rules import REPORTING_PERIOD, THRESHOLDS, Thresholds
from tallyhouse.sources.scratch import get_output_area
from tallyhouse.warehouse.model import open_warehouse


def category_matrix_with_total(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return the selection's revenue, material change and share per category, with a total row."""
    warehouse = open_warehouse(spark, data_dir, selection.period)
    return pages.category_matrix(warehouse, selection, thresholds)


def top_category_trend(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return monthly revenue for the period's top five categories."""
    warehouse = open_warehouse(spark, data_dir, selection.period)
    return pages.top_categories_by_month(warehouse, selection)


def category_detail_with_total(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return revenue, units, orders and share per category. The total counts distinct orders."""
    return pages.category_detail(open_warehouse(spark, data_dir), selection)


def region_detail_with_total(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return revenue, customers and order value per customer state, with a total row."""
    return pages.region_detail(open_warehouse(spark, data_dir), selection)


def customer_page_cards(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the five KPIs at the top of the customer page."""
    return pages.customer_cards(open_warehouse(spark, data_dir), selection)


def seller_page_cards(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the four KPIs at the top of the seller page."""
    return pages.seller_cards(open_warehouse(spark, data_dir), selection)


def delivery_page_cards(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the five KPIs at the top of the delivery page."""
    return pages.delivery_cards(open_warehouse(spark, data_dir), selection)


def seller_quality_scatter(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return review score, delivery time, cancellation rate and revenue per seller."""
    return pages.seller_scatter(open_warehouse(spark, data_dir), selection, thresholds)


def seller_watchlist_with_total(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return sellers with enough reviews (20 by default), plus their total under a null id."""
    watchlist = pages.seller_watchlist(
        open_warehouse(spark, data_dir), selection, thresholds
    )
    return watchlist.drop("seller_state")


def slicer_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Persist and return exact metrics for every combination of month and slicer values."""
    cube = summaries.build_cube(open_warehouse(spark, data_dir), period)
    return (
        get_output_area(spark, output_dir)
        .area("summaries")
        .replace("slicer_cube", cube)
    )


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Persist monthly sketches and use them to estimate active customers for every month range."""
    sketches = summaries.build_monthly_customer_sketches(
        open_warehouse(spark, data_dir), period
    )
    stored = (
        get_output_area(spark, output_dir)
        .area("summaries")
        .replace("monthly_customers", sketches)
    )
    return summaries.estimate_customers_by_month_range(stored, period)
