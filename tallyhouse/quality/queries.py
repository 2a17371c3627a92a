"""Entry points for running the data quality checks on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.period import Period
from tallyhouse.quality import exports, gaps, grain, monitoring, reconciliation
from tallyhouse.rules import REPORTING_PERIOD
from tallyhouse.sources.lazy import Tables
from tallyhouse.sources.raw import read_raw
from tallyhouse.warehouse.model import LiveWarehouse, Warehouse, open_warehouse
from tallyhouse.warehouse.staging import build_staging_tables


def post_load_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check rejections, category revenue, review coverage and the customer key."""
    return monitoring.load_checks(*_load_layers(spark, data_dir))


def dq_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw export is unique at its declared grain."""
    return exports.key_uniqueness(read_raw(spark, data_dir))


def dq_duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order line keys in staging."""
    return exports.duplicate_lines(
        build_staging_tables(read_raw(spark, data_dir))["order_items"]
    )


def dq_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct order status values and flag those missed by exact-match filters."""
    return exports.status_values(read_raw(spark, data_dir))


def dq_rejection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by source and month, flagging three consecutive increases."""
    return exports.rejection_trend(read_raw(spark, data_dir))


def dq_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders paid exactly, overpaid or underpaid against their line and freight totals."""
    return exports.reconcile_payments(read_raw(spark, data_dir))


def dq_load_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw, staging and warehouse row counts per export, including unlogged drops."""
    raw, _, warehouse = _load_layers(spark, data_dir)
    return reconciliation.load_counts(raw, warehouse)


def dq_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order system's total to the reported revenue."""
    return reconciliation.revenue_bridge(read_raw(spark, data_dir))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key relationship in the star schema."""
    return reconciliation.orphans(*_load_layers(spark, data_dir))


def dq_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or duplicate keys in each keyed warehouse table without raising an error."""
    return reconciliation.count_key_violations(open_warehouse(spark, data_dir))


def dq_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and trading days per month, flagging an incomplete final month."""
    return gaps.month_completeness(open_warehouse(spark, data_dir))


def dq_coverage_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review coverage by purchase month with the validated baseline."""
    return gaps.coverage_by_month(open_warehouse(spark, data_dir))


def dq_category_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts and revenue for missing or untranslated categories."""
    raw, _, warehouse = _load_layers(spark, data_dir)
    return gaps.category_gaps(raw, warehouse)


def dq_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique customers, order-level keys and multi-state customers by state."""
    return gaps.location_conflicts(build_staging_tables(read_raw(spark, data_dir)))


def dq_customer_counts(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count the period's customers under each definition, including the agreed active customers."""
    return grain.customer_counts(open_warehouse(spark, data_dir), period)


def dq_review_weighting(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count orders with multiple reviews and measure their effect on the mean score."""
    return grain.review_weighting(open_warehouse(spark, data_dir), period)


def dq_shared_orders(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Report multi-seller and multi-category orders, where review attribution is ambiguous."""
    return grain.multi_seller_category_orders(open_warehouse(spark, data_dir), period)


def _load_layers(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, Tables, Warehouse]:
    """Return the raw tables, plus the staging tables and virtual warehouse derived from them."""
    raw = read_raw(spark, data_dir)
    staged = build_staging_tables(raw)
    return raw, staged, LiveWarehouse(spark, staged)
