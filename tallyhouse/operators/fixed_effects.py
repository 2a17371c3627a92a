"""Least squares with two-way fixed effects: one per ``group`` (e.g. seller) and one per ``level``.

Holding everything else fixed, a group's effect is the mean of its residuals. Substituting this into
the normal equations absorbs the group effects: the between-group component is subtracted from each
cross product of two columns. The result is a sparse system with one equation per level, which is
solved by conjugate gradients in passes over the groups.

Observations are pre-aggregated into *cells*: one row per group and level, with the observation
count as ``weight`` and the sums of their values. Cells are read more than once and should be
materialised.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_columns
from tallyhouse.operators.design import DesignMatrix
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialise, temp_workspace


@dataclass(frozen=True)
class FlagEffects:
    """Coefficients of a binary flag as controls are added; ``None`` where not identified."""

    observations: int
    alone: float | None = None
    within_groups: float | None = None
    within_groups_and_levels: float | None = None


def estimate_flag_effects(cells: DataFrame) -> FlagEffects:
    """Regress an outcome on a binary flag, with and without fixed effects.

    ``cells`` must hold the sums of ``flag``, ``outcome`` and ``flagged_outcome``. Each coefficient
    is the flag-outcome cross product divided by the flag's sum of squares, after partialling out
    the controls.
    """
    levels, totals = _collect_level_totals(
        cells, ["weight", "flag", "outcome", "flagged_outcome"]
    )
    if not levels:
        return FlagEffects(0)
    n_levels = len(levels)
    n_obs, flag_sum, outcome_sum, flagged_outcome_sum = (
        total.sum() for total in totals.values()
    )
    cross_products = np.array([flag_sum, flagged_outcome_sum])

    def compute_between_group_terms(batch: SimpleNamespace) -> np.ndarray:
        flag_mean = batch.flag / batch.weight
        outcome_mean = batch.outcome / batch.weight
        flag_products = [batch.flag @ flag_mean, batch.flag @ outcome_mean]
        return np.concatenate(
            [flag_products, *map(batch.transposed, (flag_mean, outcome_mean))]
        )

    with _groups(cells, levels, ["flag", "outcome"]) as design:
        between = design.total(compute_between_group_terms, 2 + 2 * n_levels)
        rhs = np.array([totals["flag"], totals["outcome"]]) - between[2:].reshape(
            2, n_levels
        )
        # Level effects are identified only up to a constant, which cancels in the cross products.
        level_effects = design.solve(
            totals["weight"], lambda batch: -1 / batch.weight, rhs[0]
        )

    centred = cross_products - flag_sum * np.array([flag_sum, outcome_sum]) / n_obs
    within_groups = cross_products - between[:2]
    within_groups_and_levels = within_groups - rhs @ level_effects

    def compute_coefficient(sum_squares: float, cross_product: float) -> float | None:
        # A binary flag's residual sum of squares is either zero or at least 1 / (2 * n_levels).
        return (
            float(cross_product / sum_squares)
            if sum_squares > 0.25 / n_levels
            else None
        )

    residual_products = centred, within_groups, within_groups_and_levels
    return FlagEffects(
        int(n_obs), *(compute_coefficient(*pair) for pair in residual_products)
    )


def estimate_shrunk_group_means(cells: DataFrame, penalty: float) -> DataFrame:
    """Return each group's total ``weight``, total ``outcome`` and shrunk mean as ``adjusted``.

    ``adjusted`` is the overall mean plus the group effect. The effects minimise the squared
    residuals plus ``penalty`` times the sum of squared effects (ridge regression), which shrinks
    groups with few observations towards the mean.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive, or the effects are not unique")
    levels, totals = _collect_level_totals(cells, ["weight", "outcome"])
    mean = float(totals["outcome"].sum() / totals["weight"].sum()) if levels else 0.0
    centred_df = cells.withColumn("excess", F.col("outcome") - mean * F.col("weight"))

    def compute_between_group_terms(batch: SimpleNamespace) -> np.ndarray:
        return batch.transposed(batch.excess / (batch.weight + penalty))

    with _groups(centred_df, levels, ["excess"]) as design:
        centred_totals = totals["outcome"] - mean * totals["weight"]
        effects = design.solve(
            diagonal=totals["weight"] + penalty,
            row_weights=lambda batch: -1 / (batch.weight + penalty),
            side=centred_totals
            - design.total(compute_between_group_terms, len(levels)),
        )
    effects_table = pa.table(
        {"level": pa.array(levels, pa.string()), "effect": effects}
    )
    level_effects_df = cells.sparkSession.createDataFrame(effects_table)

    group_effect = F.expr("sum(excess - weight * effect)") / (F.sum("weight") + penalty)
    return (
        lookup_join(centred_df, level_effects_df, "level")
        .groupBy("group")
        .agg(*sum_columns("weight", "outcome"), (group_effect + mean).alias("adjusted"))
    )


def _collect_level_totals(
    cells: DataFrame, columns: Sequence[str]
) -> tuple[list[str | None], dict[str, np.ndarray]]:
    """Collect the levels by descending weight, and each column's sums in the same order."""
    totals = cells.groupBy("level").agg(*sum_columns(*columns)).toArrow()
    totals = totals.sort_by([("weight", "descending"), ("level", "ascending")])
    return totals["level"].to_pylist(), {
        name: np.array(totals[name], float) for name in columns
    }


@contextmanager
def _groups(
    cells: DataFrame, levels: Sequence[str | None], columns: Sequence[str]
) -> Iterator[DesignMatrix]:
    """Yield a design matrix with one row per group: its level weights and sums of ``columns``."""
    entry = F.struct(F.col("level").alias("term"), F.col("weight").alias("value"))
    groups_df = cells.groupBy("group").agg(
        F.collect_list(entry).alias("entries"), *sum_columns("weight", *columns)
    )
    with temp_workspace(cells.sparkSession) as temp_dir:
        yield DesignMatrix(materialise(groups_df.drop("group"), temp_dir), levels)
