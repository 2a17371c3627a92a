"""Entry points for running the studies on a directory of raw tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.period import Period
from tallyhouse.rules import REPORTING_PERIOD, THRESHOLDS, Thresholds
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import get_output_area
from tallyhouse.studies import complaints, lateness, promises, retention, seller_quality
from tallyhouse.warehouse.model import LiveWarehouse, open_warehouse
from tallyhouse.warehouse.staging import build_staging_tables
from tallyhouse.warehouse.versions import LATER_EXPORTS

# The last three months of the reporting period, and the three before them.
RECENT_PURCHASES = Period(date(2018, 5, 1), date(2018, 7, 31))
EARLIER_PURCHASES = Period(date(2018, 2, 1), date(2018, 4, 30))


def matched_review_gap(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the late delivery review gap, stratified by seller, category and customer state."""
    return lateness.matched_gap(open_warehouse(spark, data_dir), period)


def late_effect_controlled(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate the review gap after controlling for seller, then for seller and state."""
    return lateness.controlled_gap(open_warehouse(spark, data_dir), period)


def delivery_promise_trend(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Report whether monthly on-time rates rose due to faster deliveries or longer estimates."""
    return promises.monthly_delivery_estimates(open_warehouse(spark, data_dir), period)


def delivery_promise_backtest(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Backtest delivery estimates derived from each route's history on the last three months."""
    return promises.backtest_route_estimates(open_warehouse(spark, data_dir), period)


def seller_adjusted_delivery_days(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each seller's average delivery time, both raw and adjusted for destination state."""
    return seller_quality.adjusted_delivery_days(
        open_warehouse(spark, data_dir), period
    )


def seller_quality_clusters(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Group sellers into four clusters by review score and delivery time, best rated first."""
    return seller_quality.cluster_sellers(open_warehouse(spark, data_dir), period)


def review_failure_themes(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    thresholds: Thresholds = THRESHOLDS,
    rated_below: float = 4.0,
    cues: Mapping[str, complaints.ThemeKeywords] = complaints.THEME_KEYWORDS,
) -> DataFrame:
    """Classify complaints per low-rated seller as product, listing, fulfilment or communication."""
    warehouse = open_warehouse(spark, data_dir)
    reviews = read_raw(spark, data_dir)["raw_reviews"]
    return complaints.failure_themes(
        warehouse, reviews, period, thresholds, rated_below, cues
    )


def repeat_purchase_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate repeat purchase odds ratios for a first order's value, categories and state."""
    examples = retention.build_first_order_examples(read_raw(spark, data_dir))
    return retention.estimate_repurchase_odds_ratios(examples)


def retention_test_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recent: Period = RECENT_PURCHASES,
    seed: str = "post-purchase engagement",
    trial_id: int = 1,
    follow_up_days: int = 90,
) -> DataFrame:
    """Assign recent one-time buyers to test or control, then persist and return the assignments.

    Idempotent: assignments already stored under ``trial_id`` are returned unchanged.
    """
    trial = retention.Trial(trial_id, seed, recent, follow_up_days)
    area = get_output_area(spark, output_dir).area("trials")
    members = retention.enrol_trial_members(
        open_warehouse(spark, data_dir), trial, area
    )
    return members.select("customer_unique_id", "customer_state", "arm")


def retention_trial_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored trial's repeat rates and lift confidence interval from later exports."""
    inputs = read_raw(spark, data_dir)
    later_exports = {
        raw_name: inputs[name] for name, (raw_name, _) in LATER_EXPORTS.items()
    }
    warehouse = LiveWarehouse(spark, build_staging_tables(later_exports))
    return retention.trial_readout(warehouse, inputs[retention.ASSIGNMENTS])


def retention_trial_dry_run(
    spark: SparkSession,
    data_dir: str,
    recent: Period = EARLIER_PURCHASES,
    seed: str = "dry run",
    follow_up_days: int = 90,
    power: float = 0.8,
) -> DataFrame:
    """Estimate the baseline repeat rate and minimum detectable lift for a retention trial."""
    trial = retention.Trial(0, seed, recent, follow_up_days)
    return retention.trial_dry_run(open_warehouse(spark, data_dir), trial, power)
