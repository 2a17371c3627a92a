"""The data quality log, which persists the results of all post-load checks together."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count
from tallyhouse.operators.joins import union_all
from tallyhouse.quality import exports, gaps, monitoring, queries, reconciliation
from tallyhouse.sources.lazy import LazyTables, override_tables
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import materialise, get_output_area, temp_workspace
from tallyhouse.warehouse import star
from tallyhouse.warehouse.model import LiveWarehouse, Warehouse
from tallyhouse.warehouse.staging import build_staging_tables

QUALITY = "quality"

# Maps each logged check to the SQL predicate that identifies its failing rows.
FAILURE_CONDITIONS = {
    queries.post_load_monitoring: "NOT passed",
    queries.dq_key_uniqueness: "NOT passed",
    queries.dq_duplicate_order_lines: "row_count > 1",
    queries.dq_status_values: "missed_by_filters OR NOT is_known",
    queries.dq_rejection_trend: "sustained_rise",
    queries.dq_load_recon: "unlogged_rows > 0",
    queries.dq_orphan_keys: "orphan_rows > 0",
    queries.dq_month_completeness: "orders = 0 OR is_partial",
    queries.dq_coverage_monitor: "below_baseline",
    queries.dq_category_gaps: "kind != 'translated'",
}


def data_quality_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the routine post-load check results and return row and failure counts per check.

    The order-customer and line-order joins are computed once and reused by all checks.
    """
    raw = read_raw(spark, data_dir)
    area = get_output_area(spark, output_dir).area(QUALITY)
    staged = build_staging_tables(raw)
    with temp_workspace(spark) as temp_dir, area.update() as update:
        warehouse = _materialise_facts(LiveWarehouse(spark, staged), temp_dir)
        checks = {
            "post_load_monitoring": partial(
                monitoring.load_checks, raw, staged, warehouse
            ),
            "dq_key_uniqueness": partial(exports.key_uniqueness, raw),
            "dq_duplicate_order_lines": partial(
                exports.duplicate_lines, staged["order_items"]
            ),
            "dq_status_values": partial(exports.status_values, raw),
            "dq_rejection_trend": partial(exports.rejection_trend, raw),
            "dq_load_recon": partial(reconciliation.load_counts, raw, warehouse),
            "dq_orphan_keys": partial(reconciliation.orphans, raw, staged, warehouse),
            "dq_month_completeness": partial(gaps.month_completeness, warehouse),
            "dq_coverage_monitor": partial(gaps.coverage_by_month, warehouse),
            "dq_category_gaps": partial(gaps.category_gaps, raw, warehouse),
        }
        update.replace_all(LazyTables(checks))
    return union_all(
        update.read(check.__name__).select(
            F.lit(check.__name__).alias("check_name"),
            row_count("row_count"),
            F.count_if(F.expr(failure_condition)).alias("findings"),
        )
        for check, failure_condition in FAILURE_CONDITIONS.items()
    )


def _materialise_facts(warehouse: LiveWarehouse, temp_dir: str) -> Warehouse:
    """Materialise order and line facts without enforcing keys, so checks can report violations."""
    orders = materialise(warehouse.tables["fact_orders"], temp_dir)
    lines = materialise(
        star.fact_order_items(warehouse.staged["order_items"], orders), temp_dir
    )
    tables = override_tables(
        warehouse.tables, fact_orders=orders, fact_order_items=lines
    )
    return Warehouse(warehouse.spark, tables)
