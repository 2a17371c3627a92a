"""Estimate the effect of late delivery on review scores, controlling for seller and region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_expressions
from tallyhouse.functions.numbers import ratio, sum_or_zero
from tallyhouse.operators.fixed_effects import estimate_flag_effects
from tallyhouse.operators.totals import create_single_row
from tallyhouse.period import Period
from tallyhouse.sources.scratch import materialise, temp_workspace
from tallyhouse.warehouse.dimensions import REVIEW_TOTALS
from tallyhouse.warehouse.figures import REVIEW_METRICS
from tallyhouse.warehouse.model import Warehouse


def matched_gap(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute the on-time vs. late review gap, stratified by seller, category and customer state.

    Strata are weighted by late review count. Only those with both on-time and late reviews can
    be compared.
    """
    strata_cols = ["seller_id", "category", "customer_state"]
    gap = ratio("on_time_score_sum", "on_time_reviews") - ratio(
        "late_score_sum", "late_reviews"
    )
    return (
        warehouse.sold_baskets(period, *strata_cols, *REVIEW_TOTALS)
        .groupBy(*strata_cols)
        .agg(*sum_expressions(REVIEW_METRICS))
        .filter("on_time_reviews > 0 AND late_reviews > 0")
        .agg(
            row_count("strata"),
            sum_or_zero("late_reviews").alias("late_reviews"),
            sum_or_zero("on_time_reviews").alias("on_time_reviews"),
            ratio(F.sum(gap * F.col("late_reviews")), F.sum("late_reviews")).alias(
                "matched_gap"
            ),
        )
    )


def controlled_gap(warehouse: Warehouse, period: Period) -> DataFrame:
    """Estimate the on-time vs. late review gap by least squares.

    Returns one row per model: no controls, seller fixed effects, and seller and state fixed
    effects. Each review contributes one observation per seller in its order.
    """
    seller_state_totals = (
        warehouse.sold_baskets(period, "seller_id", "customer_state", *REVIEW_TOTALS)
        .filter("review_rows IS NOT NULL")
        .groupBy(
            F.col("seller_id").alias("group"), F.col("customer_state").alias("level")
        )
        .agg(
            F.sum("review_rows").alias("weight"),
            F.expr("sum(is_late * review_rows) AS flag"),
            F.sum("score_sum").alias("outcome"),
            F.expr("sum(is_late * score_sum) AS flagged_outcome"),
        )
    )
    with temp_workspace(warehouse.spark) as temp_dir:
        effects = estimate_flag_effects(materialise(seller_state_totals, temp_dir))
    effects_by_controls = {
        "none": effects.alone,
        "seller": effects.within_groups,
        "seller_and_state": effects.within_groups_and_levels,
    }
    rows = (
        F.struct(
            F.lit(controls).alias("controls"),
            F.lit(effects.observations).cast("bigint").alias("observations"),
            (0.0 - F.lit(effect).cast("double")).alias("review_gap"),
        )
        for controls, effect in effects_by_controls.items()
    )
    return create_single_row(warehouse.spark, F.inline(F.array(*rows)))
