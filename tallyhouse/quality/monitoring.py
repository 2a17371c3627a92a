"""Pass/fail data quality checks to run after every load."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analysis.delivery import compute_review_coverage
from tallyhouse.functions.columns import row_count, sum_expressions, sum_columns
from tallyhouse.functions.dates import month_index, month_label
from tallyhouse.functions.numbers import money, percentage, sum_or_zero
from tallyhouse.functions.orders import is_delivered
from tallyhouse.operators.joins import merge_aggregates, union_all
from tallyhouse.operators.sieve import bloom_filter_join
from tallyhouse.operators.totals import with_empty_groups
from tallyhouse.period import Period
from tallyhouse.quality.exports import sustained_rise
from tallyhouse.rules import COVERAGE_BASELINE_PCT
from tallyhouse.sources.lazy import Tables
from tallyhouse.warehouse.dimensions import CUSTOMER
from tallyhouse.warehouse.model import Warehouse
from tallyhouse.warehouse.staging import REJECTION_TABLES, build_rejection_log


class Check(NamedTuple):
    """A required comparison between a load metric and another metric or a constant."""

    observed: str
    comparison: str
    expected: str


CHECKS = {
    # No row is rejected.
    **{name: Check(name, "=", "0") for name in REJECTION_TABLES},
    # All revenue maps to a known product, and therefore to a category.
    "category_revenue": Check("listed_revenue", "=", "revenue"),
    # Review coverage meets the validated baseline.
    "review_coverage_pct": Check("coverage_pct", ">=", str(COVERAGE_BASELINE_PCT)),
    # The customer key links orders, so there are fewer unique customers than order-level keys.
    "persons": Check("persons", "<", "order_level_keys"),
}


def load_checks(raw: Tables, staged: Tables, warehouse: Warehouse) -> DataFrame:
    """Return one row per check with ``observed`` and ``expected`` values and a ``passed`` flag."""
    metrics = [
        *(staged[name].agg(row_count(name)) for name in REJECTION_TABLES),
        staged["customers"].agg(row_count("order_level_keys")),
        _compute_order_metrics(warehouse, raw["raw_products"]),
    ]
    check_results = [_evaluate_check(name, check) for name, check in CHECKS.items()]
    return merge_aggregates(metrics).select(F.inline(F.array(*check_results)))


def monthly_verdicts(
    raw: Tables,
    staged: Tables,
    warehouse: Warehouse,
    period: Period,
    coverage_baseline: Decimal = COVERAGE_BASELINE_PCT,
) -> DataFrame:
    """Evaluate whether the data was fit to publish at the end of each month in the period.

    A month ``is_cleared`` if cumulative review coverage meets the baseline and no source shows a
    sustained increase in rejections. Otherwise ``failed_checks`` lists the failures.
    """
    window = Window.orderBy("month")
    coverage_pct = percentage(
        F.sum("reviewed").over(window), F.sum("delivered").over(window), 2
    )
    below_baseline = ~F.coalesce(
        F.col("coverage_pct") >= coverage_baseline, F.lit(False)
    )
    failures = F.concat_ws(
        ", ", F.when(below_baseline, "review_coverage"), F.sort_array("rises")
    )
    metrics = union_all(
        [
            compute_review_coverage(warehouse, "month"),
            _find_rising_rejections(raw, staged),
        ]
    )
    return (
        with_empty_groups(metrics, "month", period.months)
        .groupBy("month")
        .agg(
            *sum_columns("reviewed", "delivered"), F.collect_list("rise").alias("rises")
        )
        .withColumn("coverage_pct", coverage_pct)
        .filter(F.col("month").between(period.months.start, period.months.stop - 1))
        .select(
            month_label(),
            "coverage_pct",
            F.size("rises").alias("rising_sources"),
            (failures == "").alias("is_cleared"),
            F.nullif(failures, F.lit("")).alias("failed_checks"),
        )
    )


def _find_rising_rejections(raw: Tables, staged: Tables) -> DataFrame:
    """Find sustained rejection increases by source and month. Only rejected rows join to orders."""
    rejections = build_rejection_log(staged)
    return (
        rejections.groupBy("source_table", "order_id")
        .agg(row_count("rejected_rows"))
        .join(
            bloom_filter_join(raw["raw_orders"], rejections, ["order_id"]), "order_id"
        )
        .groupBy("source_table", month_index("order_purchase_timestamp").alias("month"))
        .agg(*sum_columns("rejected_rows"))
        .select(
            "month",
            F.expr("'rising_rejected_' || source_table AS rise"),
            sustained_rise(),
        )
        .filter("sustained_rise")
    )


def _compute_order_metrics(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Compute revenue, review coverage and unique customers in one pass over the orders."""
    revenue_exprs = {
        "revenue": "revenue",
        "listed_revenue": "if(listed, revenue, NULL)",
    }
    order_revenue = (
        warehouse.described_lines(None)
        .join(products.selectExpr("product_id", "true AS listed"), "product_id", "left")
        .groupBy("order_id")
        .agg(*sum_expressions(revenue_exprs))
    )
    delivered = is_delivered()
    reviewed = delivered & F.col("review_rows").isNotNull()
    return (
        warehouse.orders(None, "review_rows")
        .join(order_revenue, "order_id", "left")
        .agg(
            *(
                sum_or_zero(F.when(delivered, F.col(name))).alias(name)
                for name in revenue_exprs
            ),
            percentage(F.count_if(reviewed), F.count_if(delivered), 2).alias(
                "coverage_pct"
            ),
            F.count_distinct(CUSTOMER.key).alias("persons"),
        )
    )


def _evaluate_check(name: str, check: Check) -> Column:
    """Build the result struct for a check. A null metric fails the check."""
    condition = f"{check.observed} {check.comparison} {check.expected}"
    return F.struct(
        F.lit(name).alias("check_name"),
        money(check.observed).alias("observed"),
        money(check.expected).alias("expected"),
        F.expr(f"coalesce({condition}, false)").alias("passed"),
    )
