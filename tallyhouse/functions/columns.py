"""Helpers for column arguments and common aggregations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up additive metrics to a coarser grain."""
    return sum_expressions({name: name for name in names})


def sum_expressions(metrics: Mapping[str, str]) -> list[Column]:
    """Sum each SQL expression, aliased to its key. Spark prunes any sums unused downstream."""
    return [
        F.expr(f"sum({expression}) AS {name}") for name, expression in metrics.items()
    ]


def row_count(name: str) -> Column:
    """Return the group's row count, aliased to ``name``."""
    return F.expr(f"count(*) AS {name}")
