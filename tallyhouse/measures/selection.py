"""Selections for the report's four slicers: period, category, customer state and seller state.

Category and seller state filter order lines; period and customer state filter orders.
A :class:`Selection` is one set of slicer values, applied as filters pushed down to the file scans.
:class:`SavedSelections` is a table of selections, all evaluated in a single pass.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index
from tallyhouse.operators.joins import lookup_join, merge_aggregates
from tallyhouse.operators.totals import create_single_row
from tallyhouse.period import Period
from tallyhouse.rules import REPORTING_PERIOD
from tallyhouse.warehouse.dimensions import LINE_COLUMNS
from tallyhouse.warehouse.model import Warehouse

SLICERS = ("category", "customer_state", "seller_state")


@dataclass(frozen=True)
class Selection:
    """One set of slicer values, matched exactly to cleaned labels. ``None`` means no filter."""

    period: Period = REPORTING_PERIOD
    category: str | None = None
    customer_state: str | None = None
    seller_state: str | None = None

    # A single selection needs no key columns to identify its rows.
    keys: ClassVar[tuple[str, ...]] = ()
    line_keys: ClassVar[tuple[str, ...]] = ()

    @property
    def slicers(self) -> tuple[str, ...]:
        """The attributes on which the selection filters."""
        return tuple(name for name in SLICERS if getattr(self, name) is not None)

    def fitted_to(self, warehouse: Warehouse) -> Selection:
        """Return this selection unchanged, since its period is already set."""
        return self

    def without(self, columns: Collection[str]) -> Selection:
        """Return a copy with any filters on ``columns`` cleared."""
        return replace(self, **{name: None for name in self.slicers if name in columns})

    def keep_lines(self, lines: DataFrame) -> DataFrame:
        """Filter lines by the selected category and seller state."""
        for name in self.slicers:
            if name in LINE_COLUMNS:
                lines = lines.filter(F.col(name) == getattr(self, name))
        return lines

    def keep_orders(self, df: DataFrame, date_filter: Column) -> DataFrame:
        """Filter rows by the selected customer state and ``date_filter``.

        Adds the selection's ``start_date`` and ``end_date``, which ``date_filter`` can reference.
        """
        if self.customer_state is not None:
            df = df.filter(F.col("customer_state") == self.customer_state)
        date_bounds = {
            "start_date": F.expr(f"DATE '{self.period.start}'"),
            "end_date": F.expr(f"DATE '{self.period.end}'"),
        }
        return df.withColumns(date_bounds).filter(date_filter)

    def one_row_each(self, spark: SparkSession) -> DataFrame:
        """Return a placeholder row for this selection, even if it matches no data."""
        return create_single_row(spark)

    def flag(self, df: DataFrame, name: str, columns: Collection[str]) -> DataFrame:
        """Add a column indicating whether the selection filters on any of ``columns``."""
        return df.withColumn(
            name, F.lit(any(slicer in columns for slicer in self.slicers))
        )


@dataclass(frozen=True)
class SavedSelections:
    """Selections keyed by ``selection_id``, with the same interface as :class:`Selection`.

    Rows are matched to selections with equi-joins, so the selections table can be of any size.
    """

    settings: DataFrame
    slicers: tuple[str, ...] = SLICERS
    period: Period | None = None

    keys: ClassVar[tuple[str, ...]] = ("selection_id",)

    @property
    def line_keys(self) -> tuple[str, ...]:
        """The key columns that identify a line filter, which multiple selections can share."""
        return tuple(f"chosen_{name}" for name in self.slicers if name in LINE_COLUMNS)

    def fitted_to(self, warehouse: Warehouse) -> SavedSelections:
        """Return the selections with ``period`` set to their overall date range, to prune scans.

        Open-ended selections are clamped to a year beyond the order dates, the largest offset
        that any measure uses.
        """
        if self.period is not None:
            return self
        date_ranges = [
            self.settings.selectExpr(
                "min(start_date) AS first_set", "max(end_date) AS last_set"
            ),
            warehouse.order_days().selectExpr(
                "add_months(min(purchase_date), -12) AS earliest",
                "add_months(max(purchase_date), 12) AS latest",
            ),
        ]
        merged_ranges = merge_aggregates(date_ranges).dropna()
        bounds = merged_ranges.selectExpr(
            "greatest(first_set, earliest)", "least(last_set, latest)"
        ).first()
        # With no selections or no orders, nothing matches regardless of the period.
        return replace(self, period=Period(*bounds) if bounds else REPORTING_PERIOD)

    def without(self, columns: Collection[str]) -> SavedSelections:
        """Return a copy with any filters on ``columns`` cleared."""
        return replace(
            self, slicers=tuple(name for name in self.slicers if name not in columns)
        )

    def keep_lines(self, lines: DataFrame) -> DataFrame:
        """Emit each line once per matching line filter, at most four times."""
        if not self.line_keys:
            return lines
        columns_by_key = {key: key.removeprefix("chosen_") for key in self.line_keys}
        for key, name in columns_by_key.items():
            value_or_wildcard = (
                f"if({name} IS NULL, array({name}), array({name}, NULL))"
            )
            lines = lines.withColumn(key, F.explode(F.expr(value_or_wildcard)))
        filters = self.settings.selectExpr(
            *(f"{name} AS {key}" for key, name in columns_by_key.items())
        )
        return lookup_join(lines, filters, self.line_keys, "left_semi")

    def keep_orders(self, df: DataFrame, date_filter: Column) -> DataFrame:
        """Join rows to selections on line filter, customer state and ``date_filter``.

        Selections are exploded by month, so each row is compared only to those covering its month.
        """
        first_month = F.greatest(
            month_index("start_date"), F.lit(self.period.months.start)
        )
        last_month = F.least(
            month_index("end_date"), F.lit(self.period.months.stop - 1)
        )
        selections_by_month = self.settings.filter(first_month <= last_month).select(
            "selection_id",
            "start_date",
            "end_date",
            *(F.expr(f"{name} AS saved_{name}") for name in self.slicers),
            F.explode(F.sequence(first_month, last_month)).alias("saved_month"),
        )
        filters = [
            (
                f"saved_{name} <=> chosen_{name}"
                if name in LINE_COLUMNS
                else f"saved_{name} IS NULL OR saved_{name} = {name}"
            )
            for name in self.slicers
        ]
        same_month = F.col("month") == F.col("saved_month")
        return df.join(
            selections_by_month, [same_month, date_filter, *map(F.expr, filters)]
        )

    def one_row_each(self, spark: SparkSession) -> DataFrame:
        """Return one row per selection, including those that match no data."""
        return self.settings.select("selection_id")

    def flag(self, df: DataFrame, name: str, columns: Collection[str]) -> DataFrame:
        """Add a column indicating whether each row's selection filters on any of ``columns``."""
        conditions = [
            f"{slicer} IS NOT NULL" for slicer in self.slicers if slicer in columns
        ]
        has_filter = F.expr(" OR ".join(conditions) or "false").alias(name)
        return df.join(self.settings.select("selection_id", has_filter), "selection_id")


AnySelection = Selection | SavedSelections

# The selection applied when the report first opens.
DEFAULT_SELECTION = Selection()
