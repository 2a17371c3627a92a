"""Repeat purchase modelling and randomised controlled trials for customer retention."""

from dataclasses import dataclass
from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.dates import in_period
from tallyhouse.functions.numbers import ratio, sum_or_zero
from tallyhouse.functions.orders import is_delivered
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.logistic import fit_logistic
from tallyhouse.operators.sampling import assign_stratified_arms
from tallyhouse.period import Period
from tallyhouse.sources.lazy import Tables
from tallyhouse.sources.scratch import materialise, temp_workspace
from tallyhouse.sources.tables import TableArea
from tallyhouse.warehouse.dimensions import CUSTOMER
from tallyhouse.warehouse.model import Warehouse
from tallyhouse.warehouse.staging import clean_orders, build_staging_tables

ARMS = ("test", "control")
ASSIGNMENTS = "trial_assignments"
VALUE_TERM = "log_value"

# Critical z-value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


class TrialConflict(ValueError):
    """Raised when a trial ID is already used by a trial with a different name or dates."""


@dataclass(frozen=True)
class Trial:
    """A trial targeting one-time buyers from the ``recent`` period. ``name`` seeds assignment."""

    trial_id: int
    name: str
    recent: Period
    follow_up_days: int = 90

    @property
    def terms(self) -> dict[str, object]:
        """The metadata stored with each assignment: trial name and measurement window."""
        return {
            "trial_name": self.name,
            "start_date": self.recent.end + timedelta(1),
            "end_date": self.recent.end + timedelta(self.follow_up_days),
        }


def build_first_order_examples(raw: Tables) -> DataFrame:
    """Build training examples from each customer's first order.

    ``entries`` holds the sparse features, ``cases`` counts customers and ``hits`` counts repeat
    buyers. Identical first orders are aggregated into one row to speed up training iterations.

    Reads the raw tables because the warehouse stores neither the purchase time of day nor the
    customer's state at the time of an earlier order.
    """
    staged = build_staging_tables(raw)
    baskets = (
        staged["order_items"]
        .join(staged["products"], "product_id", "left")
        .groupBy("order_id")
        .agg(F.sum("price").alias("value"), F.collect_set("category").alias("categories"))
        .withColumn("categories", F.sort_array("categories"))
    )
    orders = clean_orders(raw["raw_orders"], carry=("order_purchase_timestamp",))
    first_order = F.min_by(
        F.struct("value", "categories", "customer_state"),
        F.struct("order_purchase_timestamp", "order_id"),
    )
    first_order_counts = (
        orders.where(is_delivered())
        .join(baskets, "order_id")
        .join(staged["customers"], "customer_id")
        .groupBy(CUSTOMER.key)
        .agg(first_order.alias("first"), row_count("orders"))
        .groupBy("first")
        .agg(row_count("cases"), F.expr("count_if(orders > 1) AS hits"))
    )
    categorical_features = F.array_append(
        F.transform("first.categories", lambda name: F.concat(F.lit("category="), name)),
        F.concat(F.lit("state="), "first.customer_state"),
    )
    sparse_features = F.array_append(
        F.transform(
            F.array_compact(categorical_features),
            lambda name: F.struct(name.alias("term"), F.lit(1.0).alias("value")),
        ),
        F.struct(F.lit(VALUE_TERM).alias("term"), F.log("first.value").alias("value")),
    )
    return first_order_counts.select(sparse_features.alias("entries"), "cases", "hits")


def estimate_repurchase_odds_ratios(examples: DataFrame) -> DataFrame:
    """Estimate each first-order feature's adjusted repurchase odds ratio by logistic regression.

    The ratios are null if all customers or no customers purchased again.
    """
    spark = examples.sparkSession
    with temp_workspace(spark) as temp_dir:
        training_data = materialise(examples, temp_dir)
        feature_stats = training_data.select(F.inline("entries"), "cases", "hits").groupBy("term")
        feature_stats = feature_stats.agg(
            F.expr("sum(if(value != 0, cases, 0)) AS persons"),
            ratio("sum(hits)", "sum(cases)").alias("repeat_rate"),
        )
        features = sorted(feature_stats.collect(), key=lambda feature: (-feature.persons, feature.term))
        feature_names = [feature.term for feature in features]
        # Every example includes VALUE_TERM, so its repeat rate is the overall base rate.
        base_rate = next((row.repeat_rate for row in features if row.term == VALUE_TERM), 0.0)
        odds_ratios = [None] * len(feature_names)
        if 0 < base_rate < 1:
            odds_ratios = np.exp(fit_logistic(training_data, feature_names, base_rate))
    result = {
        "feature": pa.array(feature_names, pa.string()),
        "persons": pa.array([feature.persons for feature in features], pa.int64()),
        "odds_ratio": pa.array(odds_ratios, pa.float64()),
    }
    return spark.createDataFrame(pa.table(result))


def assign_trial_arms(warehouse: Warehouse, trial: Trial, history: Period | None = None) -> DataFrame:
    """Split eligible customers evenly between the trial arms, stratified by state.

    A customer is eligible if their only purchase in ``history`` falls within ``trial.recent``.
    """
    agg_exprs = {"orders": "count(revenue)", "bought": "max(if(revenue IS NULL, NULL, purchase_date))"}
    one_time_buyers = (
        warehouse.persons(history, agg_exprs, "revenue", "customer_state")
        .where((F.col("orders") == 1) & in_period(trial.recent, "bought"))
        .select(CUSTOMER.key, "customer_state")
    )
    return assign_stratified_arms(one_time_buyers, ["customer_state"], CUSTOMER.key, ARMS, trial.name).select(
        F.lit(trial.trial_id).cast("bigint").alias("trial_id"),
        *(F.lit(value).alias(name) for name, value in trial.terms.items()),
        "*",
    )


def enrol_trial_members(warehouse: Warehouse, trial: Trial, area: TableArea) -> DataFrame:
    """Return a trial's stored assignments, creating them if they do not exist.

    Existing assignments are never recomputed, even if the source data changes.

    Raises:
        TrialConflict: The ID is already used by a different trial.
    """
    matches_trial = F.col("trial_id") == trial.trial_id
    with area.update() as update:
        assignments = update.previous.get(ASSIGNMENTS)
        existing_trial = None if assignments is None else assignments.where(matches_trial).select(*trial.terms).first()
        if existing_trial is None:
            update.append(ASSIGNMENTS, assign_trial_arms(warehouse, trial))
        elif existing_trial.asDict() != trial.terms:
            raise TrialConflict(
                f"trial {trial.trial_id} is '{existing_trial.trial_name}', from {existing_trial.start_date} "
                f"to {existing_trial.end_date}; give the new one another id"
            )
    return update.read(ASSIGNMENTS).where(matches_trial)


def trial_readout(warehouse: Warehouse, assignments: DataFrame) -> DataFrame:
    """Compute repeat purchase rates by trial and arm, using each member's measurement window.

    ``lift`` is the test rate minus the control rate, and is significant if its 95% confidence
    interval excludes 0. Assignments to any other arm are not counted.
    """
    purchases = warehouse.sold_baskets().select(CUSTOMER.key, "purchase_date").distinct()
    members = (
        lookup_join(assignments.distinct(), purchases, CUSTOMER.key)
        .groupBy("trial_id", "arm", CUSTOMER.key)
        .agg(F.expr("any(purchase_date BETWEEN start_date AND end_date) AS repeats"))
    )
    counts = [
        *(F.expr(f"count_if(arm = '{arm}') AS {arm}_persons") for arm in ARMS),
        *(F.expr(f"count_if(arm = '{arm}' AND repeats) AS {arm}_repeaters") for arm in ARMS),
    ]
    margin = Z_SCORE_95 * _standard_error()
    return (
        members.groupBy("trial_id")
        .agg(*counts)
        .withColumns({f"{arm}_rate": ratio(f"{arm}_repeaters", f"{arm}_persons") for arm in ARMS})
        .withColumn("lift", F.col("test_rate") - F.col("control_rate"))
        .withColumns({"lift_low": F.col("lift") - margin, "lift_high": F.col("lift") + margin})
        .withColumn("is_significant", F.expr("lift_low > 0 OR lift_high < 0"))
    )


def trial_dry_run(warehouse: Warehouse, trial: Trial, power: float = 0.8) -> DataFrame:
    """Run an A/A test on historical data and return a single summary row.

    Assignment uses purchases up to the end of ``trial.recent``. Neither arm was treated, so the
    rates give the expected baseline. An observed lift is significant beyond the ``margin`` of
    error. ``detectable_lift`` is the minimum detectable effect at the given ``power``.
    """
    assignments = assign_trial_arms(warehouse, trial, history=Period(date.min, trial.recent.end))
    mde_multiplier = Z_SCORE_95 + NormalDist().inv_cdf(power)
    agg_exprs = []
    for arm in ARMS:
        agg_exprs += sum_or_zero(f"{arm}_persons").alias(f"{arm}_persons"), *sum_columns(f"{arm}_rate")
    return (
        trial_readout(warehouse, assignments)
        .agg(*agg_exprs, *sum_columns("lift"))
        .withColumn("margin", Z_SCORE_95 * _standard_error())
        .withColumns({"power": F.lit(power), "detectable_lift": mde_multiplier * _standard_error()})
    )


def _standard_error() -> Column:
    """Return the standard error of the difference between the test and control rates."""
    return F.sqrt(sum(ratio(f"{arm}_rate * (1 - {arm}_rate)", f"{arm}_persons") for arm in ARMS))
