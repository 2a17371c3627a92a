"""Measure evaluation."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.measures.catalog import MEASURES, Measure, Scope
from tallyhouse.measures.cells import Cells
from tallyhouse.measures.selection import AnySelection
from tallyhouse.measures.tallies import SALES_AGGREGATION, plan_aggregations
from tallyhouse.operators.joins import lookup_join, merge_aggregates
from tallyhouse.rules import THRESHOLDS, Thresholds
from tallyhouse.warehouse.dimensions import CUSTOMER, DATE, LINE_COLUMNS
from tallyhouse.warehouse.model import Warehouse

GROUPING_COLUMNS = (*DATE.columns, *CUSTOMER.columns, *LINE_COLUMNS)


class ScopeError(ValueError):
    """An order-level measure was filtered or grouped by a product or seller column."""


def evaluate(
    warehouse: Warehouse,
    selection: AnySelection,
    measures: Sequence[str | Measure],
    by: Sequence[str] = (),
    *,
    totals: bool = False,
    sellers: DataFrame | None = None,
    strict: bool = True,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Compute the unrounded measures for each selection and group.

    Groups in which every measure is blank are dropped. Ungrouped results and grand totals always
    have a row, with counts of 0 and null amounts and rates if nothing matches.

    Args:
        warehouse: The tables to read.
        selection: A single selection, or a table of selections, which adds ``selection_id``.
        measures: Names from the catalog, or custom measures over the same base metrics.
        by: Columns to group by, from ``GROUPING_COLUMNS``.
        totals: Add subtotals from right to left and a grand total, marked by ``rolled_up``.
            They are computed from source rows, since distinct counts and means are not additive.
        sellers: Keep only lines with these ``seller_id`` values, for example when a table shows
            a subset of sellers and its total must cover only that subset.
        strict: Whether to reject a product or seller column with an order-level measure, which
            would repeat the same misleading value everywhere. If false, the measure ignores the
            column, and ``filters_ignored`` flags the selections whose filters were ignored.
        thresholds: The volumes below which changes and seller scores are suppressed.
    """
    resolved_measures = [_measure(measure) for measure in measures]
    cells = Cells(warehouse, selection.fitted_to(warehouse), tuple(by), totals, sellers)
    _validate_measure_scope(resolved_measures, cells, strict)

    constants = {name: F.lit(value) for name, value in asdict(thresholds).items()}
    metrics = [
        name
        for measure in resolved_measures
        for name in measure.inputs
        if name not in constants
    ]
    result = _aggregate_metrics(cells, metrics).withColumns(constants)
    if by:
        all_blank = F.array_min(
            F.array(*(measure.is_blank() for measure in resolved_measures))
        )
        result = result.filter(~all_blank | (F.col("rolled_up") == cells.grand_total))
    if not strict:
        result = selection.flag(
            result,
            "filters_ignored",
            LINE_COLUMNS if _get_order_level_measures(resolved_measures) else (),
        )
    return result.select(
        *selection.keys,
        *([] if strict else ["filters_ignored"]),
        *(["rolled_up"] if by and totals else []),
        *(F.col(f"by_{name}").alias(name) for name in by),
        *(measure.value().alias(measure.name) for measure in resolved_measures),
    )


def _measure(measure: str | Measure) -> Measure:
    if isinstance(measure, Measure):
        return measure
    if measure not in MEASURES:
        raise ValueError(
            f"unknown measure {measure!r}; choose from {', '.join(MEASURES)}"
        )
    return MEASURES[measure]


def _get_order_level_measures(measures: Sequence[Measure]) -> list[str]:
    """Return the names of the measures to which product and seller columns do not apply."""
    return [measure.name for measure in measures if measure.scope is Scope.ORDER]


def _validate_measure_scope(
    measures: Sequence[Measure], cells: Cells, strict: bool
) -> None:
    if not measures:
        raise ValueError("name at least one measure")
    if len(set(cells.by)) < len(cells.by) or not set(cells.attributes) <= set(
        GROUPING_COLUMNS
    ):
        raise ValueError(
            f"group by distinct columns out of {', '.join(GROUPING_COLUMNS)}"
        )
    order_level_measures = _get_order_level_measures(measures)
    line_columns = [name for name in cells.attributes if name in LINE_COLUMNS]
    if strict and order_level_measures and line_columns:
        raise ScopeError(
            f"{', '.join(line_columns)} cannot reach {', '.join(order_level_measures)}; "
            "use the seller-aware measures, or pass strict=False"
        )


def _aggregate_metrics(cells: Cells, metrics: Sequence[str]) -> DataFrame:
    """Return one row of metrics per cell. A metric repeats across grouping columns it ignores."""
    cell_aggregates, coarser_aggregates = [], []
    for aggregation, metric_names in plan_aggregations(metrics).items():
        effective_cells = cells.ignoring(aggregation.blind_to)
        aggregated = aggregation.compute(effective_cells).select(
            *effective_cells.keys, *metric_names
        )
        if effective_cells.keys == cells.keys:
            cell_aggregates.append(aggregated)
        else:
            coarser_aggregates.append((aggregated, effective_cells.keys))
    if not cell_aggregates:
        cell_aggregates.append(SALES_AGGREGATION.compute(cells).select(*cells.keys))

    selection_rows = cells.selection.one_row_each(cells.warehouse.spark)
    if cells.by and cells.totals:
        cell_aggregates.append(
            selection_rows.withColumn("rolled_up", F.lit(cells.grand_total))
        )
    elif cells.selection.keys and not cells.by:
        cell_aggregates.append(selection_rows)

    result = merge_aggregates(cell_aggregates, cells.keys)
    for aggregated, join_keys in coarser_aggregates:
        result = lookup_join(result, aggregated, join_keys)
    return result
