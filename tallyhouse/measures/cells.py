"""Result cells (the groups of a query) and the assignment of warehouse rows to them."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_columns
from tallyhouse.measures.selection import AnySelection
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.warehouse.dimensions import AMOUNTS, LINE_COLUMNS, SELLER
from tallyhouse.warehouse.model import Warehouse


@dataclass(frozen=True)
class Cells:
    """The filter and grouping context of a query.

    There is one cell per selection and combination of ``by`` values, plus one per total.
    Grouping values are stored in ``by_<column>``, which is null when that column is rolled up.
    As in SQL's ``GROUPING_ID``, ``rolled_up`` has a bit set for each rolled-up column.
    The ``ignored`` columns are excluded from both filtering and grouping.
    """

    warehouse: Warehouse
    selection: AnySelection
    by: tuple[str, ...] = ()
    totals: bool = False
    sellers: DataFrame | None = None
    ignored: tuple[str, ...] = ()

    @property
    def grouped(self) -> list[str]:
        """The ``by`` columns that are not ignored."""
        return [name for name in self.by if name not in self.ignored]

    @property
    def keys(self) -> list[str]:
        """The key columns that uniquely identify a cell."""
        rollup_keys = ["rolled_up"] if self.by else []
        return [
            *self.selection.keys,
            *rollup_keys,
            *(f"by_{name}" for name in self.grouped),
        ]

    @property
    def mentioned(self) -> list[str]:
        """All dimension columns used for filtering or grouping, including ignored ones."""
        seller_keys = [] if self.sellers is None else [SELLER.key]
        return list(dict.fromkeys([*self.selection.slicers, *self.by, *seller_keys]))

    @property
    def attributes(self) -> list[str]:
        """The dimension columns required to assign a row to its cells."""
        return [name for name in self.mentioned if name not in self.ignored]

    @property
    def grand_total(self) -> int:
        """The ``rolled_up`` value of the grand total."""
        return 2 ** len(self.by) - 1

    def ignoring(self, columns: Collection[str]) -> Cells:
        """Return a copy that excludes ``columns`` from filtering and grouping."""
        return replace(self, ignored=(*self.ignored, *columns))

    def is_split_by(self, columns: Collection[str]) -> Column:
        """Return a predicate for cells grouped by any of ``columns`` at their rollup level."""
        bits = [
            2 ** self.by[::-1].index(name) for name in self.grouped if name in columns
        ]
        return F.expr(f"rolled_up < {max(bits)}" if bits else "false")

    def keep_lines(self, lines: DataFrame) -> DataFrame:
        """Apply the product and seller filters."""
        if self.sellers is not None and SELLER.key not in self.ignored:
            lines = lookup_join(
                lines, self.sellers.select(SELLER.key), SELLER.key, "left_semi"
            )
        return self._filters.keep_lines(lines)

    def keep_orders(
        self, df: DataFrame, date_filter: Column | None = None
    ) -> DataFrame:
        """Apply the customer and date filters, emitting each row once per matching selection."""
        if date_filter is None:
            date_filter = F.expr(
                "purchase_date >= start_date AND purchase_date <= end_date"
            )
        return self._filters.keep_orders(df, date_filter)

    def label(self, df: DataFrame) -> DataFrame:
        """Explode rows by rollup level and add grouping keys for the columns present."""
        if not self.by:
            return df
        input_columns = df.columns
        if "rolled_up" not in input_columns:
            levels = F.lit([2**depth - 1 for depth in range(len(self.by) + 1)])
            df = df.withColumn(
                "rolled_up", F.explode(levels) if self.totals else F.lit(0)
            )
        group_columns = [name for name in self.grouped if name in input_columns]
        return df.withColumns(
            {
                f"by_{name}": F.when(self.is_split_by([name]), F.col(name))
                for name in group_columns
            }
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Emit each row of :meth:`orders`, :meth:`held_orders` or :meth:`sales` once per cell."""
        return self.label(self.keep_orders(df))

    def orders(self, *attributes: str) -> DataFrame:
        """Return all orders, with or without lines, for cells that ignore products and sellers."""
        return self.warehouse.orders(
            self.selection.period, *self.attributes, *attributes
        )

    def held_orders(self, *attributes: str) -> DataFrame:
        """Return the distinct orders containing the selected lines, with only those lines' amounts.

        This propagates product and seller filters, which apply only to lines, to orders and their
        reviews. Orders are deduplicated before they are replicated per selection.
        """
        period = self.selection.period
        columns = [*self.attributes, *attributes]
        line_columns = [name for name in columns if name in LINE_COLUMNS]
        if not line_columns:
            return self.warehouse.baskets(period, *columns)
        lines = self.keep_lines(self.warehouse.described_lines(period, *line_columns))
        group_keys = list(self._filters.line_keys)
        if line_group_keys := [
            f"by_{name}" for name in self.grouped if name in LINE_COLUMNS
        ]:
            lines = self.label(lines)
            group_keys += ["rolled_up", *line_group_keys]
        if not (line_group_keys and self._totals_are_of_whole_orders):
            return self.warehouse.to_baskets(lines, group_keys, period, *columns)
        is_line_group = self.is_split_by(LINE_COLUMNS)
        partial_orders = self.warehouse.to_baskets(
            lines.filter(is_line_group), group_keys, period, *columns
        )
        full_orders = self.warehouse.baskets(
            period, *(name for name in columns if name not in line_columns)
        )
        return union_all(
            [partial_orders, self.label(full_orders).filter(~is_line_group)]
        )

    def sales(self, *attributes: str) -> DataFrame:
        """Return the selected lines of delivered orders.

        For saved selections, lines are pre-aggregated by day. That aggregation retains the ignored
        columns, so its plan is identical for any coarser cells and Spark runs it only once.
        """
        period = self.selection.period
        if not self.selection.keys:
            return self.keep_lines(
                self.warehouse.sold_lines(period, *self.attributes, *attributes)
            )
        keys = dict.fromkeys(["purchase_date", "month", *self.mentioned, *attributes])
        daily_sales = (
            self.warehouse.sold_lines(period, *keys)
            .groupBy(*keys)
            .agg(*sum_columns(*AMOUNTS))
        )
        return self.keep_lines(daily_sales)

    @property
    def _totals_are_of_whole_orders(self) -> bool:
        """Whether totals over all products and sellers can use precomputed order amounts."""
        no_line_filters = self.sellers is None and set(
            self._filters.slicers
        ).isdisjoint(LINE_COLUMNS)
        return (
            self.totals
            and no_line_filters
            and self.warehouse.has_order_amounts(self.selection.period)
        )

    @property
    def _filters(self) -> AnySelection:
        return self.selection.without(self.ignored)
