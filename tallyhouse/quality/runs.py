"""Per-run history of validation metrics, used as the baseline for new loads."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import money
from tallyhouse.operators.joins import union_all
from tallyhouse.quality.reconciliation import ReconciliationError
from tallyhouse.sources.lazy import Tables
from tallyhouse.sources.tables import Update

RUN_HISTORY = "run_figures"


def record_runs(update: Update, runs: Mapping[str, DataFrame]) -> DataFrame:
    """Upsert each run's single row of metrics, replacing any earlier entries for that run.

    Returns the history: one row per ``run`` and ``figure`` with its ``value``.
    """
    update.replace(RUN_HISTORY, with_runs(update.previous, runs))
    return update.read(RUN_HISTORY)


def with_runs(stored_tables: Tables, runs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the history with the given runs upserted, without writing it."""
    entries = [
        metrics.select(*(money(name).alias(name) for name in metrics.columns))
        .unpivot([], None, "figure", "value")
        .withColumn("run", F.lit(run))
        for run, metrics in runs.items()
    ]
    if RUN_HISTORY in stored_tables:
        entries.append(stored_tables[RUN_HISTORY].filter(~F.col("run").isin(*runs)))
    return union_all(entries)


def get_recorded_metrics(history: DataFrame, run: str, schema: StructType) -> DataFrame:
    """Pivot a run's stored metrics into one row with the columns and types in ``schema``."""
    metric_cols = (
        _pivot_value("figure", f.name).cast(f.dataType).alias(f.name) for f in schema
    )
    return history.filter(F.col("run") == run).agg(*metric_cols)


def compare_runs(history: DataFrame, previous: str, current: str) -> DataFrame:
    """Compare two runs' stored metrics and flag decreases, since the data should only grow."""
    previous_value = _pivot_value("run", previous)
    current_value = _pivot_value("run", current)
    return (
        history.filter(F.col("run").isin(previous, current))
        .groupBy("figure")
        .agg(
            previous_value.alias("previous_value"),
            current_value.alias("current_value"),
            money(current_value - previous_value).alias("change"),
            (current_value < previous_value).alias("has_dropped"),
        )
    )


def require_no_decrease(
    history: DataFrame, previous: str, current: str, metrics: Collection[str]
) -> None:
    """Raise :class:`ReconciliationError` if any given metric decreased between two stored runs."""
    comparison = compare_runs(history, previous, current).filter(
        F.col("figure").isin(*metrics)
    )
    rows_with_baseline = (
        comparison.filter("previous_value IS NOT NULL").fillna(0).collect()
    )
    if not rows_with_baseline:
        raise ReconciliationError(f"no figures are recorded for the run {previous}")
    decreases = [
        f"{row.figure} from {row.previous_value} to {row.current_value}"
        for row in sorted(rows_with_baseline)
        if row.current_value < row.previous_value
    ]
    if decreases:
        raise ReconciliationError(
            f"figures fell since the run {previous}: {', '.join(decreases)}"
        )


def _pivot_value(pivot_col: str, label: str) -> Column:
    """Return ``value`` from the group's single row where ``pivot_col`` equals ``label``."""
    return F.max(F.when(F.col(pivot_col) == label, F.col("value")))
