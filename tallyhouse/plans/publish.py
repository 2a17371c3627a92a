"""Publish the business query results and the datasets for the report pages."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analysis import categories, customers, delivery, revenue, sellers
from tallyhouse.functions.columns import row_count
from tallyhouse.functions.numbers import money
from tallyhouse.measures import evaluate
from tallyhouse.measures.selection import DEFAULT_SELECTION, Selection
from tallyhouse.operators.joins import merge_aggregates, union_all
from tallyhouse.period import Period
from tallyhouse.plans.build import write_warehouse
from tallyhouse.quality.reconciliation import ReconciliationError
from tallyhouse.report import pages
from tallyhouse.rules import REPORTING_PERIOD, THRESHOLDS, Thresholds
from tallyhouse.sources.lazy import LazyTables, Tables
from tallyhouse.sources.scratch import materialise, get_output_area, temp_workspace
from tallyhouse.sources.tables import TableArea
from tallyhouse.warehouse.dimensions import CUSTOMER_HISTORY, SELLER
from tallyhouse.warehouse.model import LiveWarehouse, Warehouse, open_warehouse
from tallyhouse.warehouse.short_keys import with_hashed_keys

ANSWERS = "answers"
REPORT = "report"

QUESTIONS: dict[str, Callable[[Warehouse, Period], DataFrame]] = {
    "headline_figures": revenue.headline,
    "monthly_revenue_trend": revenue.monthly_trend,
    "category_mix": categories.mix,
    "category_mom_material": categories.material_change,
    "repeat_purchase_rate": customers.repeat_rates,
    "new_vs_returning_period": customers.new_and_returning,
    "new_vs_returning_monthly": customers.monthly_new_and_returning,
    "revenue_by_customer_state": customers.revenue_by_state,
    "seller_concentration": sellers.concentration,
    "top_sellers": sellers.largest,
    "worst_sellers": sellers.lowest_rated,
    "cancellation_rates": sellers.cancellation,
    "delivery_headline": delivery.headline,
    "review_coverage": lambda warehouse, _: delivery.compute_review_coverage(warehouse),
    "review_gap": delivery.score_gap,
    "late_rate_by_state": delivery.by_state,
    "monthly_delivery_trend": delivery.monthly_trend,
}

# Query results whose revenue can be reconciled with the headline total.
REVENUE_ANSWERS = (
    "monthly_revenue_trend",
    "category_mix",
    "revenue_by_customer_state",
    "top_sellers",
)


def write_answers(
    warehouse: Warehouse,
    output: TableArea,
    period: Period,
    thresholds: Thresholds = THRESHOLDS,
) -> Tables:
    """Run every business query for the period and write one table per query."""
    area = output.area(ANSWERS)
    with temp_workspace(warehouse.spark) as temp_dir, area.update() as update:
        joined = warehouse.with_short_keys().prejoined(
            temp_dir, period, (), ["category"]
        )
        queries = {
            name: partial(query, joined, period) for name, query in QUESTIONS.items()
        }
        for name in ("category_mom_material", "worst_sellers"):
            queries[name] = partial(queries[name], thresholds)
        update.replace_all(LazyTables(queries))
    return area.tables()


def write_report(
    warehouse: Warehouse,
    output: TableArea,
    selection: Selection,
    thresholds: Thresholds = THRESHOLDS,
    run_id: str | None = None,
    pre_publish_hook: Callable[[], object] | None = None,
) -> Tables:
    """Write one table per visual, plus the notes. Nothing is published unless revenue reconciles.

    ``pre_publish_hook`` is called immediately before publishing and can abort it by raising.
    The write is skipped if ``run_id`` has already published the report.
    """
    area = output.area(REPORT)
    if area.published_by(run_id):
        return area.tables()
    # Without slicers, the seller page needs no join and reads the stored order lines directly.
    slicer_attributes = [*selection.slicers, SELLER.key] if selection.slicers else []
    with temp_workspace(warehouse.spark) as temp_dir, area.update(run_id) as update:
        joined = warehouse.with_short_keys().prejoined(
            temp_dir,
            selection.period,
            order_attributes=["year_month", "customer_state", *CUSTOMER_HISTORY],
            line_attributes=["year_month", "category", *slicer_attributes],
        )
        independent_visuals = {
            name: partial(visual, joined, selection)
            for name, visual in {**pages.VISUALS, "notes": pages.notes}.items()
            if visual not in pages.SELLER_METRIC_VISUALS
        }
        independent_visuals["category_matrix"] = partial(
            independent_visuals["category_matrix"], thresholds
        )
        update.replace_all(LazyTables(independent_visuals))
        seller_metrics = materialise(
            pages.compute_seller_metrics(joined, selection, thresholds), temp_dir
        )
        for visual in pages.SELLER_METRIC_VISUALS:
            update.replace(
                visual.__name__, visual(joined, selection, thresholds, seller_metrics)
            )

        cards = update.read("executive_cards")
        matrix = update.read("category_matrix")
        reconcile_report(warehouse, selection, cards, matrix)
        if pre_publish_hook is not None:
            pre_publish_hook()
    return area.tables()


def reconcile_report(
    warehouse: Warehouse, selection: Selection, cards: DataFrame, matrix: DataFrame
) -> None:
    """Check that revenue matches across the warehouse, the revenue card and the category matrix."""
    sources = [
        evaluate(warehouse, selection, ["total_revenue"]).toDF("warehouse"),
        cards.selectExpr("total_revenue AS revenue_card"),
        matrix.selectExpr(
            "sum(revenue) FILTER (WHERE is_total) AS matrix_total",
            "sum(revenue) FILTER (WHERE NOT is_total) AS matrix_rows",
        ),
    ]
    amounts = merge_aggregates(sources).first().asDict()
    if len(set(amounts.values())) > 1:
        details = ", ".join(f"{source} {amount}" for source, amount in amounts.items())
        raise ReconciliationError(f"the report's revenue does not reconcile: {details}")


def business_query_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Write all business query results and return row counts and revenue for the main ones.

    Monthly and state revenue sum to the headline total; categories and top sellers cover a subset.
    """
    with stored_warehouse(open_warehouse(spark, data_dir, period)) as warehouse:
        tables = write_answers(
            warehouse, get_output_area(spark, output_dir), period, thresholds
        )
    headline = tables["headline_figures"].filter("scope = 'period'")
    results = {
        "headline_period": headline.withColumnRenamed("total_revenue", "revenue")
    }
    results |= {name: tables[name] for name in REVENUE_ANSWERS}
    agg_exprs = row_count("row_count"), money(F.sum("revenue")).alias("revenue")
    return union_all(
        df.select(F.lit(name).alias("result_name"), *agg_exprs)
        for name, df in results.items()
    )


def report_pack_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Publish the data for all five pages with slicers applied and return the executive cards."""
    with stored_warehouse(
        open_warehouse(spark, data_dir, selection.period)
    ) as warehouse:
        report = write_report(
            warehouse, get_output_area(spark, output_dir), selection, thresholds
        )
    return report["executive_cards"].drop("filters_ignored")


@contextmanager
def stored_warehouse(warehouse: Warehouse) -> Iterator[Warehouse]:
    """Yield a stored warehouse unchanged, or materialise a virtual one in a temporary workspace.

    The temporary copy is deleted on exit. Its customer and product IDs are hashed to numbers, so
    use it only for jobs that output neither.
    """
    if not isinstance(warehouse, LiveWarehouse):
        yield warehouse
        return
    with temp_workspace(warehouse.spark) as temp_dir:
        area = TableArea(warehouse.spark, temp_dir)
        yield write_warehouse(
            with_hashed_keys(warehouse.staged), area, warehouse.calendar
        )
