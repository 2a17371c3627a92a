"""Run the monthly pipeline from raw tables to the published report, and compare runs."""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analysis.revenue import headline, compute_monthly_sales
from tallyhouse.concurrency import JobPool
from tallyhouse.functions.columns import row_count
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.numbers import money
from tallyhouse.measures import Selection
from tallyhouse.operators.joins import merge_aggregates
from tallyhouse.period import Period, month_end, format_month
from tallyhouse.plans.build import write_staging, write_warehouse
from tallyhouse.plans.publish import stored_warehouse, write_report
from tallyhouse.quality.monitoring import monthly_verdicts
from tallyhouse.quality.reconciliation import (
    ReconciliationError,
    compute_build_metrics,
    compute_core_metrics,
)
from tallyhouse.quality.runs import (
    compare_runs,
    record_runs,
    get_recorded_metrics,
    require_no_decrease,
    with_runs,
)
from tallyhouse.rules import (
    COVERAGE_BASELINE_PCT,
    REPORTING_PERIOD,
    THRESHOLDS,
    Thresholds,
    get_covering_calendar,
)
from tallyhouse.sources.lazy import Tables
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import get_output_area
from tallyhouse.warehouse.model import LiveWarehouse, Warehouse
from tallyhouse.warehouse.staging import (
    REJECTION_TABLES,
    DEFAULT_CLEANING,
    CleaningOptions,
    build_staging_tables,
)

log = logging.getLogger(__name__)

CHECKS_AREA = "checks"
MONTHLY_STATUS_TABLE = "monthly_verdicts"
HEADLINE_METRICS = ("total_revenue", "units_sold", "total_orders", "active_customers")

# Each export contains the full history, so a decrease in any of these suggests it is incomplete.
NON_DECREASING_METRICS = (
    "dim_customer_rows",
    "fact_orders_rows",
    "fact_order_items_rows",
    "fact_reviews_rows",
    "delivered_revenue",
)


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
    *,
    calendar: Period | None = None,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
    run_id: str | None = None,
    previous_run: str | None = None,
    thresholds: Thresholds = THRESHOLDS,
    coverage_baseline: Decimal = COVERAGE_BASELINE_PCT,
    stop_on_alert: bool = False,
) -> DataFrame:
    """Stage the raw tables, rebuild the warehouse, record quality checks and publish the report.

    Rejected rows are counted but do not fail the run. A key violation or a decrease in row counts
    or revenue since ``previous_run`` fails it and leaves the previous warehouse in place. A revenue
    mismatch leaves the previous report in place. Low review coverage or rising rejections in the
    last month are recorded and logged, and block publication only with ``stop_on_alert``.
    Returns one row with rejection counts, full-history headline metrics and the report's revenue.

    An interrupted run is safe to retry. Reusing a ``run_id`` skips the layers that already
    completed, so use a new ID whenever the inputs or parameters change.
    """
    output = get_output_area(spark, output_dir)
    raw = read_raw(spark, data_dir)
    checks_area = output.area(CHECKS_AREA)
    run_label = run_id or str(period)
    log.info("staging %s into %s", data_dir, output.root)
    staged = write_staging(build_staging_tables(raw, cleaning), output, run_id=run_id)

    def validate_no_decrease(new_warehouse: Warehouse) -> None:
        if previous_run is not None:
            pending_run = f"after {previous_run}"
            history = with_runs(
                checks_area.tables(),
                {pending_run: compute_build_metrics(staged, new_warehouse)},
            )
            require_no_decrease(
                history, previous_run, pending_run, NON_DECREASING_METRICS
            )

    log.info("building the warehouse")
    calendar_period = calendar or get_covering_calendar(period)
    warehouse = write_warehouse(
        staged, output, calendar_period, run_id, validate_no_decrease
    ).with_short_keys()
    metrics = _compute_run_metrics(staged, warehouse, period)

    def record_checks() -> DataFrame:
        monthly_status = monthly_verdicts(
            raw, staged, warehouse, period, coverage_baseline
        )
        with checks_area.update() as update:
            update.replace(MONTHLY_STATUS_TABLE, monthly_status)
            history = record_runs(update, {run_label: metrics})
        _raise_alerts(update.read(MONTHLY_STATUS_TABLE), stop_on_alert)
        return history

    log.info("recording the checks and preparing the report for %s", period)
    with JobPool(spark) as pool:
        wait_for_checks = pool.submit(record_checks).result
        report = write_report(
            warehouse, output, Selection(period), thresholds, run_id, wait_for_checks
        )
    summary_schema = metrics.select(*REJECTION_TABLES, *HEADLINE_METRICS).schema
    report_revenue = report["executive_cards"].selectExpr(
        "total_revenue AS report_revenue"
    )
    return merge_aggregates(
        [
            get_recorded_metrics(wait_for_checks(), run_label, summary_schema),
            report_revenue,
        ]
    )


def monitored_publication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
    coverage_baseline: Decimal = COVERAGE_BASELINE_PCT,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Write each month's quality status and publish the report through the latest passing month.

    No data is repaired. If no month passes, any existing report is left unchanged.
    """
    output = get_output_area(spark, output_dir)
    raw = read_raw(spark, data_dir)
    staged = build_staging_tables(raw)
    with stored_warehouse(
        LiveWarehouse(spark, staged, get_covering_calendar(period))
    ) as stored:
        warehouse = stored.with_short_keys()
        check_results = monthly_verdicts(
            raw, staged, warehouse, period, coverage_baseline
        )
        check_results = _with_report_months(check_results, warehouse, period)
        monthly_status = output.area(CHECKS_AREA).replace(
            MONTHLY_STATUS_TABLE, check_results
        )
        (report_month,) = monthly_status.agg(F.max("report_month")).first()
        if report_month is None:
            log.warning(
                "no month of %s clears its checks, so nothing is published", period
            )
        else:
            end = next(
                month_end(month)
                for month in period.months
                if format_month(month) == report_month
            )
            selection = Selection(Period(period.start, min(end, period.end)))
            write_report(warehouse, output, selection, thresholds)
    return monthly_status.drop("failed_checks")


def refresh_run_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record and compare warehouse metrics before and after applying order updates."""
    raw = read_raw(spark, data_dir)
    staged_by_run = {
        "previous": build_staging_tables(raw),
        "current": build_staging_tables(raw, CleaningOptions(apply_updates=True)),
    }
    metrics_by_run = {
        run: compute_core_metrics(LiveWarehouse(spark, staged))
        for run, staged in staged_by_run.items()
    }
    with get_output_area(spark, output_dir).area(CHECKS_AREA).update() as update:
        history = record_runs(update, metrics_by_run)
    return compare_runs(history, *metrics_by_run)


def _with_report_months(
    monthly_status: DataFrame, warehouse: Warehouse, period: Period
) -> DataFrame:
    """Add the latest passing month as of each row and the cumulative revenue through that month."""
    sales = compute_monthly_sales(warehouse, period).select(month_label(), "revenue")
    cumulative_window = Window.orderBy("year_month")
    is_cleared = F.col("is_cleared")
    return (
        merge_aggregates([monthly_status, sales], ["year_month"])
        .withColumn(
            "to_date", F.when(is_cleared, F.sum("revenue").over(cumulative_window))
        )
        .select(
            *monthly_status.columns,
            F.max(F.when(is_cleared, F.col("year_month")))
            .over(cumulative_window)
            .alias("report_month"),
            money(F.max("to_date").over(cumulative_window)).alias("report_revenue"),
        )
    )


def _raise_alerts(monthly_status: DataFrame, stop_on_alert: bool) -> None:
    """Log a warning if the last month fails its checks, or raise if ``stop_on_alert`` is set."""
    for month in monthly_status.orderBy(F.desc("year_month")).take(1):
        if not month.is_cleared:
            message = f"{month.year_month} fails these checks: {month.failed_checks}"
            if stop_on_alert:
                raise ReconciliationError(message)
            log.warning(message)


def _compute_run_metrics(
    staged: Tables, warehouse: Warehouse, period: Period
) -> DataFrame:
    rejection_counts = [staged[name].agg(row_count(name)) for name in REJECTION_TABLES]
    headline_metrics = (
        headline(warehouse, period)
        .filter("scope = 'full_history'")
        .select(*HEADLINE_METRICS)
    )
    return merge_aggregates(
        [*rejection_counts, compute_build_metrics(staged, warehouse), headline_metrics]
    )
